"""Alerts for episodes that went without a visit for too long.

Visit reports arrive in any order, some of them months late, so an alert can be
disproved by a report that comes after it. The stream keeps the visits themselves;
alerts follow from all visits known when they are read, and one that a late report
disproves is gone from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demografia.functions.parsing import trimmed
from demografia.streaming.sources import episode_update_stream

MAX_DAYS = 400
VISITS = "episode_id long, visit_date date, last boolean"


def visits_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the distinct visits of arriving reports under ``out``.

    Each batch has its own folder, replaced if the batch is replayed, and holds one row
    for each episode and day. ``last`` marks visits after which none is due.
    """
    reports = episode_update_stream(spark, source, max_files_per_trigger)

    def keep(batch: DataFrame, batch_id: int) -> None:
        ended = trimmed("change").isin("close", "void")
        visits = batch.groupBy("episode_id", "visit_date").agg(F.max(F.coalesce(ended, F.lit(False))).alias("last"))
        visits.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        reports.writeStream.queryName("visits")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(keep)
        .trigger(**trigger)
        .start()
    )


def overdue_visits(spark: SparkSession, visits_path: str, max_days: int = MAX_DAYS) -> DataFrame:
    """Visits whose next one came, or is still missing, more than ``max_days`` later.

    Whether a missing visit is overdue is judged on the day of the latest visit of all.

    Columns: episode_id, last_visit, due_by, next_visit (null if there is none yet).
    """
    kept = spark.read.schema(VISITS).parquet(visits_path)
    today = kept.agg(F.max("visit_date")).first()[0]
    visits = kept.groupBy("episode_id", "visit_date").agg(F.max("last").alias("last"))
    following = F.lead("visit_date").over(Window.partitionBy("episode_id").orderBy("visit_date"))
    due = F.date_add("visit_date", max_days)
    return (
        visits.select("episode_id", F.col("visit_date").alias("last_visit"), due.alias("due_by"), following.alias("next_visit"), "last")
        .filter(~F.col("last") & (F.coalesce("next_visit", F.lit(today)) > F.col("due_by")))
        .drop("last")
    )


OVERDUE_VISITS_SQL = """
WITH v AS (
  SELECT episode_id, visit_date,
         bool_or(regexp_replace(change, '^\\s+|\\s+$', '', 'g') IN ('close', 'void')) AS ended
  FROM episode_updates GROUP BY ALL
),
n AS (SELECT *, lead(visit_date) OVER (PARTITION BY episode_id ORDER BY visit_date) AS next_visit FROM v)
SELECT episode_id, visit_date AS last_visit, CAST(visit_date + INTERVAL 400 DAY AS DATE) AS due_by, next_visit
FROM n
WHERE NOT ended AND coalesce(next_visit, (SELECT max(visit_date) FROM v)) > visit_date + INTERVAL 400 DAY
"""
