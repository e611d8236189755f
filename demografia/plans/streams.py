"""Streaming jobs over an export folder, run to completion of what is
available (``availableNow``) and restartable: progress, de-duplication and
winner state live in checkpoints under the shared storage folder, so a
rerun resumes where the last one stopped and re-processes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demografia.operators.cleaning import typed_episodes
from demografia.operators.updates import CURRENT_COLUMNS
from demografia.session import dataset_folder
from demografia.sources.tables import read_episode_export, table_path
from demografia.streaming import episodes as episode_streams
from demografia.streaming import monitoring
from demografia.streaming import updates as update_streams
from demografia.streaming import visits


def _folder(spark: SparkSession, source_dir: str, name: str) -> str:
    return dataset_folder(spark, source_dir, "streams", name)


def stream_parse_episodes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse newly exported episodes into the typed table, quarantining bad
    ones; returns the typed table."""
    base = _folder(spark, source_dir, "parse_episodes")
    query = episode_streams.parse_episodes_stream(
        spark,
        table_path(source_dir, "residency_episodes"),
        f"{base}/typed",
        f"{base}/quarantine",
        f"{base}/checkpoint",
    )
    query.awaitTermination()
    return episode_streams.read_parsed_episodes(spark, f"{base}/typed")


def stream_population_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the mid-year population series current as episodes arrive."""
    base = _folder(spark, source_dir, "population_series")
    query = episode_streams.population_series_stream(
        spark,
        table_path(source_dir, "residency_episodes"),
        base,
        f"{base}/checkpoint",
    )
    query.awaitTermination()
    return episode_streams.read_population_series(spark, base).orderBy("year")


def _base_episodes(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    """The cleaned episodes' current-table columns, written once per run so
    every micro-batch joins a stored table instead of re-cleaning."""
    eps = typed_episodes(read_episode_export(spark, source_dir)).select(
        *[c for c in CURRENT_COLUMNS if c != "last_update_id"]
    )
    eps.write.mode("overwrite").parquet(f"{folder}/base")
    return spark.read.schema(eps.schema).parquet(f"{folder}/base")


def stream_apply_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert arriving visit updates into the current episode table."""
    folder = _folder(spark, source_dir, "apply_updates")
    base = _base_episodes(spark, source_dir, folder)
    queries = update_streams.apply_updates_stream(
        spark,
        table_path(source_dir, "episode_updates"),
        base,
        f"{folder}/winners",
        f"{folder}/rejected",
        f"{folder}/checkpoint",
    )
    for q in queries:
        q.awaitTermination()
    return update_streams.current_episodes(spark, base, f"{folder}/winners")


def late_record_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes per start month by capture delay, maintained as a stream."""
    folder = _folder(spark, source_dir, "late_record_counts")
    query = monitoring.capture_delay_stream(
        spark, table_path(source_dir, "residency_episodes"), f"{folder}/counts", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/counts").orderBy("start_month")


def update_round_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Updates per visit round and change, maintained as a stream."""
    folder = _folder(spark, source_dir, "update_round_counts")
    # Known ids are stored once per run so micro-batches join a table
    # instead of re-reading the export.
    ids = read_episode_export(spark, source_dir).select("episode_id").distinct()
    ids.write.mode("overwrite").parquet(f"{folder}/known_ids")
    known = spark.read.schema(ids.schema).parquet(f"{folder}/known_ids")
    for query in monitoring.update_counts_stream(
        spark, table_path(source_dir, "episode_updates"), known, f"{folder}/counts", f"{folder}/checkpoint"
    ):
        query.awaitTermination()
    counts = monitoring.read_update_counts(spark, f"{folder}/counts", known)
    return counts.orderBy("round_no", "change")


def overdue_visits_job(spark: SparkSession, source_dir: str, max_days: int = visits.MAX_DAYS) -> DataFrame:
    """Episodes that went without a visit for more than ``max_days``, for field teams."""
    folder = _folder(spark, source_dir, "overdue_visits")
    query = visits.visits_stream(
        spark, table_path(source_dir, "episode_updates"), f"{folder}/visits", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return visits.overdue_visits(spark, f"{folder}/visits", max_days)
