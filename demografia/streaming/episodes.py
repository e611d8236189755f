"""Incremental parsing of the episode export and the live population series.

Re-delivered copies are dropped by a streaming de-duplication on
``episode_id`` whose state lives in the checkpoint, so a copy arriving in a
later batch, or after a restart, adds nothing. Each micro-batch is written
to its own ``batch_id=<n>`` folder with overwrite: if a batch is replayed
after a failure, the replay replaces its own earlier attempt, which makes
the output exactly-once without a transactional table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from demografia.operators.cleaning import TYPED_EPISODES_SQL, type_episode_rows, with_reject_reason
from demografia.operators.population import census_axis, distinct_person_years
from demografia.session import path_exists, stored
from demografia.streaming.sources import episode_export_stream

# Columns of the streamed typed episode table.
PARSED_COLUMNS = [
    "episode_id",
    "perm_id",
    "sex",
    "dob",
    "household",
    "bairro",
    "latitude",
    "longitude",
    "start_date",
    "start_type",
    "end_date",
    "end_type",
    "year",
    "recorded_at",
]

# Columns of the stored population series: one row per year of the axis.
SERIES_SCHEMA = "year int, total_population long, batch_id long"


def _start(df: DataFrame, name: str, checkpoint: str, sink, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def parse_episodes_stream(
    spark: SparkSession,
    source: str,
    typed_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Type newly exported episodes into ``typed_path`` and set rejected
    ones aside in ``quarantine_path``."""
    distinct = episode_export_stream(spark, source, max_files_per_trigger).dropDuplicates(["episode_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = with_reject_reason(batch)
        checked.filter(F.col("reject_reason").isNotNull()).select(
            "episode_id",
            F.col("reject_reason").alias("reason"),
            F.col("start_date").alias("raw_start_date"),
            F.col("end_date").alias("raw_end_date"),
        ).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        type_episode_rows(batch).select(*PARSED_COLUMNS).write.mode("overwrite").parquet(
            f"{typed_path}/batch_id={batch_id}"
        )

    return _start(distinct, "parse_episodes", checkpoint, write_batch, available_now)


def parsed_schema(spark: SparkSession) -> StructType:
    from demografia.sources.tables import EPISODE_EXPORT_SCHEMA

    empty = spark.createDataFrame([], EPISODE_EXPORT_SCHEMA)
    return type_episode_rows(empty).select(*PARSED_COLUMNS).schema


def read_parsed_episodes(spark: SparkSession, typed_path: str) -> DataFrame:
    """The typed episode table written by ``parse_episodes_stream``."""
    schema = parsed_schema(spark).add("batch_id", "long")
    return spark.read.schema(schema).parquet(typed_path).select(*PARSED_COLUMNS)


def population_series_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the mid-year population series current as episodes arrive.

    A late row revises every year it covers and a new start year joins the
    axis. See ``add_to_series`` for what is kept in ``folder``.
    """
    distinct = episode_export_stream(spark, source, max_files_per_trigger).dropDuplicates(["episode_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_to_series(spark, folder, type_episode_rows(batch), batch_id)

    return _start(distinct, "population_series", checkpoint, write_batch, available_now)


def add_to_series(spark: SparkSession, folder: str, arrived: DataFrame, batch_id: int) -> None:
    """Add a batch of accepted episodes to the population series in ``folder``.

    ``residents`` keeps every (year, person) counted so far, so that a batch only
    adds people not yet counted in a year. They are looked up by a semi-join
    against the batch, which leaves the kept table where it is. Earlier
    ``episodes`` are read again only when a start year joins the axis, and for
    that year alone. ``series`` has two slots written in turn: the last complete
    series stays readable. Every step reads earlier batches only, so a replayed
    batch replaces its first attempt.
    """
    own = f"batch_id={batch_id}"
    arrived.select("perm_id", "start_date", "end_date", "year").write.mode("overwrite").parquet(
        f"{folder}/episodes/{own}"
    )
    episodes = spark.read.schema(
        "perm_id string, start_date date, end_date date, year int, batch_id long"
    ).parquet(f"{folder}/episodes")
    arrived = episodes.filter(F.col("batch_id") == batch_id)

    totals = {}
    if path_exists(spark, f"{folder}/series"):
        totals = dict(read_population_series(spark, folder, before=batch_id).collect())
    new_years = sorted(set(census_axis(arrived)) - set(totals))

    found = distinct_person_years(arrived, sorted(totals))
    if new_years:
        known = episodes.filter(F.col("batch_id") <= batch_id)
        found = found.unionByName(distinct_person_years(known, new_years))
    found = stored(found.select("year", "perm_id"))
    totals |= dict.fromkeys(new_years, 0)
    if path_exists(spark, f"{folder}/residents"):
        counted = spark.read.schema("year int, perm_id string, batch_id long").parquet(
            f"{folder}/residents"
        )
        counted = counted.filter(F.col("batch_id") < batch_id).join(
            found, ["year", "perm_id"], "left_semi"
        )
        found = found.join(counted, ["year", "perm_id"], "left_anti")
    found.write.mode("overwrite").parquet(f"{folder}/residents/{own}")

    added = spark.read.schema("year int, perm_id string").parquet(f"{folder}/residents/{own}")
    for year, people in added.groupBy("year").count().collect():
        totals[year] += people
    rows = [(year, total, batch_id) for year, total in sorted(totals.items())]
    spark.createDataFrame(rows, SERIES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/series/slot={batch_id % 2}"
    )


def read_population_series(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The series after the last batch, or after the last one ``before`` a batch.

    Columns: year, total_population.
    """
    slots = spark.read.schema(f"{SERIES_SCHEMA}, slot int").parquet(f"{folder}/series")
    if before is not None:
        slots = slots.filter(F.col("batch_id") < before)
    last = slots.agg(F.max("batch_id")).first()[0]
    return slots.filter(F.col("batch_id") == F.lit(last)).select("year", "total_population")


# ---------------------------------------------------------------------------
# DuckDB statement of the final typed table.

PARSED_EPISODES_SQL = f"SELECT {', '.join(PARSED_COLUMNS)} FROM ({TYPED_EPISODES_SQL})"
