"""Sharding by jump consistent hashing.

A document's shard follows from its key and the number of shards alone. With
one more shard, only the documents that move into the new shard change place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demografia.llm.common import running_totals
from demografia.session import stored

# Bytes counted for a document besides its text.
ROW_OVERHEAD = 16

# Jumps made per inner loop; the outer loop stops costing once a key is placed.
JUMPS = 16


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a key.

    A key standing in bucket b draws a number u from (0, 1] and jumps to bucket
    floor((b + 1) / u); the last bucket below ``shards`` is its shard. The draw
    is a hash of the key and b, so it does not depend on the number of shards.
    """

    def jump(state: Column, _: Column) -> Column:
        drawn = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1
        beyond = F.floor((state["next"] + 1) * F.lit(2.0**31) / drawn)
        return F.when(
            state["next"] < shards,
            F.struct(state["next"].alias("shard"), beyond.alias("next")),
        ).otherwise(state)

    def jumps(state: Column, _: Column) -> Column:
        steps = F.sequence(F.lit(1), F.lit(JUMPS))
        return F.when(state["next"] < shards, F.reduce(steps, state, jump)).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    rounds = F.sequence(F.lit(1), F.lit(-(-shards // JUMPS)))
    return F.reduce(rounds, start, jumps)["shard"].cast("int")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document in a shard and number the documents of each shard.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law
    (always ``key``), shard, slot (0, 1, ... within the shard) and grown_shard,
    the shard if there were one more. A null text counts as empty. Repeated
    rows share a shard and get a slot each; other columns are ignored; an
    empty table gives an empty result. Sizes of shards are even in expectation
    because keys are hashed, whatever texts repeat.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            jump_shard(F.col("doc_id"), shards).alias("shard"),
            jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
            F.xxhash64("doc_id", F.lit("slot")).alias("order"),
            F.lit(1).alias("one"),
        )
    )
    return running_totals(placed, "shard", "order", "doc_id", "one", "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        "grown_shard",
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write ``docs`` under ``path`` with one folder per shard (``shard=0``, ...).

    An existing column ``shard`` is replaced. A shard is split over several
    files by a further hash, so no task has to write a whole shard.
    """
    placed = docs.withColumn("shard", jump_shard(F.col("doc_id"), shards))
    part = F.pmod(F.xxhash64("doc_id", F.lit("file")), F.lit(8))
    placed.repartition("shard", part).write.partitionBy("shard").parquet(path)
