"""Streaming upsert of visit updates into the current episode table.

The winning update per episode is kept as streaming state: a ``max`` over a
struct ordered by (round, arrival, update id), so arrival order, batching
and re-delivered copies cannot change the winner, and a late update of an
earlier round never overrides a later round. Each batch's changed winners
are upserted by ``episode_id`` into a winners log (one folder per batch,
replaced if the batch is replayed); the current table overlays the latest
winner per episode on the base episodes when read (merge-on-read), so a
batch rewrites only the rows it changed. Rejected updates go to their own
table through an exactly-once file sink.

An update may arrive before its episode. Updates naming an unknown episode
are therefore also kept whole, and checked again against the register of the
day whenever the current table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demografia.operators.updates import apply_winners, checked_updates, rejected_updates, winning_updates
from demografia.sources.tables import EPISODE_UPDATE_SCHEMA
from demografia.streaming.sources import episode_update_stream

WINNER_SCHEMA = (
    "episode_id bigint, round_no int, received_at timestamp_ntz, update_id bigint, change string, "
    "new_end_date date, new_end_type string, batch_id long"
)


def waiting_path(winners_path: str) -> str:
    """Folder of the updates whose episode was unknown when they arrived."""
    return f"{winners_path}_waiting"


def unknown_episode_updates(updates: DataFrame, episodes: DataFrame) -> DataFrame:
    """Updates naming no episode of ``episodes``, with all their columns."""
    known = episodes.select("episode_id", F.lit(True).alias("known"))
    return updates.join(known, "episode_id", "left").filter("known is null").select(*updates.columns)


def apply_updates_stream(
    spark: SparkSession,
    source: str,
    base_episodes: DataFrame,
    winners_path: str,
    rejects_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the queries of winners, rejected updates and waiting updates."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    arriving = episode_update_stream(spark, source, max_files_per_trigger)
    checked = checked_updates(arriving, base_episodes)

    ranked = checked.filter(F.col("reject_reason").isNull()).groupBy("episode_id").agg(
        F.max(
            F.struct("round_no", "received_at", "update_id", "change", "new_end_date", "new_end_type")
        ).alias("w")
    )

    def write_winners(batch: DataFrame, batch_id: int) -> None:
        batch.select("episode_id", "w.*").write.mode("overwrite").parquet(
            f"{winners_path}/batch_id={batch_id}"
        )

    winners_query = (
        ranked.writeStream.queryName("update_winners")
        .outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/winners")
        .foreachBatch(write_winners)
        .trigger(**trigger)
        .start()
    )
    rejects_query = (
        rejected_updates(checked)
        .writeStream.queryName("rejected_updates")
        .format("parquet")
        .option("path", rejects_path)
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    waiting_query = (
        unknown_episode_updates(arriving, base_episodes)
        .writeStream.queryName("waiting_updates")
        .format("parquet")
        .option("path", waiting_path(winners_path))
        .option("checkpointLocation", f"{checkpoint}/waiting")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    return [winners_query, rejects_query, waiting_query]


def current_episodes(spark: SparkSession, base_episodes: DataFrame, winners_path: str) -> DataFrame:
    """Base episodes overlaid with the latest winner per episode, counting
    waiting updates whose episode is known by now."""
    log = spark.read.schema(WINNER_SCHEMA).parquet(winners_path).drop("batch_id")
    waiting = spark.read.schema(EPISODE_UPDATE_SCHEMA).parquet(waiting_path(winners_path))
    found = checked_updates(waiting, base_episodes).filter("reject_reason is null")
    usable = log.unionByName(found.select(*log.columns))
    return apply_winners(base_episodes, winning_updates(usable.withColumn("reject_reason", F.lit(None))))
