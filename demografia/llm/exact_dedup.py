"""Exact de-duplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib
import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demografia.llm.common import SPACES
from demografia.session import storage_root, stored

# Texts in a bucket of an index made for one corpus: about 135 MB.
BUCKET_ROWS = 3_000_000
MIN_BUCKETS = 16


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its whitespace, as 32 bytes."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACES}]+", "")
    return F.unhex(F.sha2(bare, 256))


class DigestIndex:
    """Digests of all texts kept so far, one row each, under one folder.

    The table is bucketed and sorted by digest, so new documents are compared
    with it by a merge join that does not move the index. Opening a folder
    again, also from another session, continues the index found there;
    ``buckets`` must then be the same. Size ``buckets`` for 100 to 200 MB of
    index each (about 45 bytes a text). One job may append at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = MIN_BUCKETS) -> None:
        self.spark = spark
        self.buckets = buckets
        self.table = "digests_" + hashlib.sha1(folder.encode("utf-8")).hexdigest()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION '{folder}'"
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """De-duplicate ``docs`` among themselves and against the index.

        Returns, for every row, doc_id, keep_id (the document that stays for
        its text), group_size (rows of ``docs`` with its text), kept and
        text_sha256 (hex). A text already in the index keeps its document of
        that time. Otherwise the row with the most characters stays, then the
        one with the smallest doc_id; it is added to the index. Rows without a
        doc_id stay only for texts that no other row has; keep_id is then null.

        Texts are equal if they are without whitespace; null counts as empty.
        Rows repeating a doc_id, or without one, share a verdict for each text.
        Other columns are ignored; an empty table gives an empty result and
        leaves the index as it is.
        """
        digests = stored(
            docs.select(
                "doc_id",
                F.coalesce(F.length("text"), F.lit(0)).alias("length"),
                text_digest(F.col("text")).alias("digest"),
            )
        )
        named = F.col("doc_id").isNotNull().alias("named")
        best = F.max(F.struct(named, "length", (-F.col("doc_id")).alias("id")))
        groups = stored(
            digests.groupBy("digest")
            .agg(F.count("*").alias("group_size"), best.alias("best"))
            .select("digest", "group_size", (-F.col("best.id")).alias("best_id"))
        )
        fresh = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        (
            fresh.select("digest", F.col("best_id").alias("keep_id"))
            .repartition(self.buckets, "digest")
            .write.insertInto(self.table)
        )
        verdicts = groups.join(self.entries().hint("merge"), "digest").drop("best_id")
        return digests.join(verdicts, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def entries(self) -> DataFrame:
        """The index: digest and keep_id of every text."""
        return self.spark.table(self.table)


def deduplicate(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """``DigestIndex.add`` on a new index, for a corpus that stands alone.

    Unless given, the number of buckets follows from the number of documents. The
    index leaves the catalog again; the result still reads its files.
    """
    spark = docs.sparkSession
    if buckets is None:
        buckets = max(MIN_BUCKETS, math.ceil(docs.count() / BUCKET_ROWS))
    folder = f"{storage_root(spark)}/demografia/digests/{uuid.uuid4().hex}"
    index = DigestIndex(spark, folder, buckets)
    verdicts = index.add(docs)
    spark.sql(f"DROP TABLE {index.table}")
    return verdicts
