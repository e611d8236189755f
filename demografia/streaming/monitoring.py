"""Streaming monitors: capture delay of the export and update counts.

Both are streaming aggregations whose results are small (one row per start
month, or per visit round and change), maintained in complete mode and
rewritten whole after each batch. De-duplication state makes re-delivered
copies count once, and the totals do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demografia.functions.parsing import trimmed
from demografia.operators.cleaning import TYPED_EPISODES_SQL, type_episode_rows
from demografia.sources.tables import EPISODE_UPDATE_SCHEMA
from demografia.streaming.sources import episode_export_stream, episode_update_stream
from demografia.streaming.updates import unknown_episode_updates

ON_TIME_DAYS = 30
LATE_DAYS = 365
UPDATE_LATE_DAYS = 30


def capture_delay_counts(episodes: DataFrame) -> DataFrame:
    """Accepted episodes per start month by capture delay. Columns:
    start_month, on_time, late, very_late, total."""
    delay = F.datediff(F.to_date("recorded_at"), F.col("start_date"))
    return (
        type_episode_rows(episodes)
        .groupBy(F.trunc("start_date", "month").alias("start_month"))
        .agg(
            F.count_if(delay <= ON_TIME_DAYS).alias("on_time"),
            F.count_if((delay > ON_TIME_DAYS) & (delay <= LATE_DAYS)).alias("late"),
            F.count_if(delay > LATE_DAYS).alias("very_late"),
            F.count(F.lit(1)).alias("total"),
        )
    )


def update_counts(updates: DataFrame) -> DataFrame:
    """Distinct updates per visit round and trimmed change, with those received
    more than 30 days after the visit. Columns: round_no, change, updates,
    arrived_late."""
    late = F.col("received_at") > F.date_add("visit_date", UPDATE_LATE_DAYS).cast("timestamp_ntz")
    return updates.groupBy("round_no", trimmed("change").alias("change")).agg(
        F.count(F.lit(1)).alias("updates"), F.count_if(late).alias("arrived_late")
    )


def read_update_counts(spark: SparkSession, out: str, known_ids: DataFrame) -> DataFrame:
    """The counts written so far, and how many updates name an episode that is
    still unknown. Columns: round_no, change, updates, unknown_episode,
    arrived_late."""
    waiting = spark.read.schema(EPISODE_UPDATE_SCHEMA).parquet(f"{out}_waiting")
    unknown = (
        unknown_episode_updates(waiting.dropDuplicates(["update_id"]), known_ids)
        .groupBy("round_no", trimmed("change").alias("change"))
        .agg(F.count(F.lit(1)).alias("unknown"))
    )
    return (
        spark.read.parquet(out)
        .join(unknown, ["round_no", "change"], "left")
        .select(
            "round_no",
            "change",
            "updates",
            F.coalesce("unknown", F.lit(0)).cast("bigint").alias("unknown_episode"),
            "arrived_late",
        )
    )


def _complete(df: DataFrame, name: str, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        df.writeStream.queryName(name)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**trigger)
        .start()
    )


def capture_delay_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    stream = episode_export_stream(spark, source, max_files_per_trigger).dropDuplicates(["episode_id"])
    return _complete(capture_delay_counts(stream), "capture_delay", out, checkpoint, available_now)


def update_counts_stream(
    spark: SparkSession, source: str, known_ids: DataFrame, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the counting query and the one that keeps updates of unknown
    episodes, which ``read_update_counts`` looks up again."""
    arriving = episode_update_stream(spark, source, max_files_per_trigger)
    counts = update_counts(arriving.dropDuplicates(["update_id"]))
    waiting = (
        unknown_episode_updates(arriving, known_ids)
        .writeStream.queryName("unknown_episode_updates")
        .format("parquet")
        .option("path", f"{out}_waiting")
        .option("checkpointLocation", f"{checkpoint}_waiting")
        .trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"}))
        .start()
    )
    return [_complete(counts, "update_counts", out, checkpoint, available_now), waiting]


# ---------------------------------------------------------------------------
# DuckDB statements of the final results.

LATE_RECORD_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', start_date) AS DATE) AS start_month,
       CAST(count(*) FILTER (WHERE d <= 30) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE d > 30 AND d <= 365) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE d > 365) AS BIGINT) AS very_late,
       CAST(count(*) AS BIGINT) AS total
FROM (SELECT start_date, date_diff('day', start_date, CAST(recorded_at AS DATE)) AS d
      FROM ({TYPED_EPISODES_SQL}))
GROUP BY 1
"""

UPDATE_ROUND_COUNTS_SQL = """
SELECT round_no, regexp_replace(change, '^\\s+|\\s+$', '', 'g') AS change, CAST(count(*) AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE episode_id NOT IN (SELECT episode_id FROM residency_episodes)) AS BIGINT)
         AS unknown_episode,
       CAST(count(*) FILTER (WHERE received_at > visit_date + INTERVAL 30 DAY) AS BIGINT) AS arrived_late
FROM (SELECT * FROM episode_updates QUALIFY row_number() OVER (PARTITION BY update_id) = 1)
GROUP BY ALL
"""
