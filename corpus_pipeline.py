"""Preparation of a text corpus for training, from raw documents to token ids.

Every stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is
written before the next stage reads it. All stages but the last return the
columns of the documents table. Different texts are documents of their own, also
if they share a doc_id or have none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demografia.llm import byte_bpe, exact_dedup, language, mixing, simhash
from demografia.llm.queries import rank_file
from demografia.session import storage_root, stored


# Documents that a Python worker gets at a time, at most.
BATCH = 1000


def _spare(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``docs`` doesn't have."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches from now on, as some are very long."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH:
        spark.conf.set(setting, str(BATCH))


def _with_row_numbers(docs: DataFrame) -> tuple[DataFrame, str]:
    """A written copy of ``docs`` with a number for each row, and that column's name."""
    row = _spare(docs, "row")
    return stored(docs.withColumn(row, F.monotonically_increasing_id())), row


def _only(rows: DataFrame, row: str, kept: DataFrame) -> DataFrame:
    """The rows whose numbers are in ``kept``. Texts are moved but not sorted."""
    columns = [c for c in rows.columns if c != row]
    return rows.join(kept.select(row).hint("shuffle_hash"), row, "left_semi").select(*columns)


def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in no language: those without text or without a letter.

    The model is fitted on the labelled documents; a missing ``lang`` is filled
    with its finding, a given one stays. With no labelled document to learn
    from, a missing ``lang`` stays missing.
    """
    _limit_batches(spark)
    model = language.train(docs)
    found = _spare(docs, "found")
    kept = docs.withColumn(found, language.language(F.col("text"), model)).filter(f"{found}.letter")
    known = F.nullif(F.col(f"{found}.lang"), F.lit(language.UNKNOWN))
    return kept.withColumn("lang", F.coalesce("lang", known)).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of all with the same text, whitespace aside.

    Of rows that also share the doc_id of the document that stays, one is kept.
    """
    rows, row = _with_row_numbers(docs)
    verdicts = exact_dedup.deduplicate(rows.select("doc_id", "text")).filter("kept")
    stays = verdicts.select(F.col("doc_id").alias("keep_id"), F.unhex("text_sha256").alias("digest")).distinct()
    digests = rows.select(row, "doc_id", exact_dedup.text_digest(F.col("text")).alias("text_digest"))
    same = (F.col("text_digest") == F.col("digest")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    chosen = digests.join(stays, same).groupBy("digest").agg(F.min(row).alias(row))
    return _only(rows, row, chosen)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest
    doc_id, one without a doc_id only if no other is in the group."""
    _limit_batches(spark)
    rows, row = _with_row_numbers(docs)
    groups = simhash.near_duplicates(
        rows.select(F.col(row).alias("doc_id"), "text"), shingle_words=3, max_bits=3
    ).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first")
    chosen = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first)
    return _only(rows, row, chosen.select(f"first.{row}"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and sample documents so that each source has its share of words.

    Documents are taken whole: the last one of a source is taken if at least half of
    it fits. They are told apart by a hash of doc_id and text.
    """
    key, copy = _spare(docs, "key"), _spare(docs, "copy")
    identity = F.xxhash64("doc_id", "text")
    mix = mixing.mix_documents(docs.select(identity.alias("doc_id"), "text", "source"))
    copies = F.col("copies") + F.when(2 * F.col("part") >= F.greatest("size", F.lit(1)), 1).otherwise(0)
    taken = mix.select(F.col("doc_id").alias(key), copies.cast("int").alias("copies")).dropDuplicates([key])
    repeats = taken.select(key, F.array_repeat(F.lit(True), F.col("copies")).alias(copy)).filter(F.size(copy) > 0)
    return (
        docs.withColumn(key, identity)
        .join(repeats.hint("shuffle_hash"), key)
        .select(*docs.columns, F.explode(copy).alias(key))
        .select(*docs.columns)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, lang, source, n_tokens and ids
    (packed little-endian 32-bit integers). ``exact`` says whether decoding
    them gives the text back."""
    _limit_batches(spark)
    ranks = byte_bpe.read_ranks(rank_file())
    tokens = byte_bpe.encoded_and_verified(F.col("text"), ranks)
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return docs.select("doc_id", "lang", "source", "text", tokens.alias("tokens")).select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        "tokens.ids",
        (F.col("tokens.decoded_sha256") == F.sha2(text, 256)).alias("exact"),
    )


STAGES = [
    ("language", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    folder = f"{storage_root(spark)}/demografia/pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
