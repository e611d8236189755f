"""Jobs that clean, profile and check the episode register itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.types import StructField, StructType

from demografia.operators import (
    cleaning,
    history,
    persons,
    profiling,
    reporting,
    structure,
    survival,
    updates,
)
from demografia.plans.inputs import cleaned, raw_episodes, typed
from demografia.session import dataset_folder, stored
from demografia.sources.tables import read_episode_updates


def clean_episodes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the raw export and write the cleaned table partitioned by start
    year, replacing any earlier output; returns the written table.

    Writing cuts the lineage: later jobs read the table instead of
    re-running the de-duplication shuffle and the bairro-means pass.
    """
    table = cleaning.clean_episodes(raw_episodes(spark, source_dir))
    path = dataset_folder(spark, source_dir, "clean_episodes")
    # Rebalancing on the partition column gives each year folder a few
    # well-sized files; adaptive execution splits a hot year (the baseline
    # enumeration) over several writers.
    table.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)
    return read_clean_table(spark, path, table.schema)


def read_clean_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written cleaned table back in the declared column order."""
    fields = [f for f in schema.fields if f.name != "year"] + [
        StructField("year", schema["year"].dataType)
    ]
    return spark.read.schema(StructType(fields)).parquet(path).select(*cleaning.CLEAN_COLUMNS)


def quarantine_episodes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rejected episodes with their reason to the quarantine
    table (replaced on rerun) and return it."""
    table = cleaning.quarantine_episodes(raw_episodes(spark, source_dir))
    path = dataset_folder(spark, source_dir, "quarantine_episodes")
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of the raw export."""
    return profiling.null_profile(raw_episodes(spark, source_dir))


def schema_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Types and filled counts of the cleaned table."""
    return profiling.schema_profile(cleaned(spark, source_dir))


def text_parse_failures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, unparseable and out-of-range values per raw text column."""
    return profiling.text_parse_failures(raw_episodes(spark, source_dir))


def category_levels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Levels of the category columns with their episode counts."""
    return profiling.category_levels(typed(spark, source_dir))


def bairro_coordinate_means_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-bairro means cleaning uses to fill missing coordinates."""
    return cleaning.coordinate_means(typed(spark, source_dir))


def episode_ages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age on 2020-07-01 and pyramid band of every cleaned episode."""
    return structure.episode_ages(typed(spark, source_dir))


def episode_durations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration and outcome flags of every cleaned episode."""
    return survival.episode_durations(typed(spark, source_dir))


def person_timelines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per person."""
    return persons.person_timelines(typed(spark, source_dir))


def overlapping_residence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of a person's episodes that overlap in time."""
    return persons.overlapping_residence(typed(spark, source_dir))


def apply_episode_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge visit updates into the cleaned episodes; write the current
    table and the rejected updates (both replaced on rerun) and return the
    current table. Rerunning with the same updates gives the same table."""
    eps = typed(spark, source_dir)
    # Both written tables derive from the checked updates: computed once.
    checked = stored(updates.checked_updates(read_episode_updates(spark, source_dir), eps))
    current = updates.apply_winners(eps, updates.winning_updates(checked), updates.CURRENT_COLUMNS[:-1])
    current_path = dataset_folder(spark, source_dir, "current_episodes")
    current.write.mode("overwrite").parquet(current_path)
    updates.rejected_updates(checked).write.mode("overwrite").parquet(
        dataset_folder(spark, source_dir, "rejected_updates")
    )
    return spark.read.schema(current.schema).parquet(current_path)


def contradictory_histories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes that contradict their person's history once all updates are applied,
    so that the register can be corrected."""
    eps = typed(spark, source_dir)
    checked = updates.checked_updates(read_episode_updates(spark, source_dir), eps)
    columns = ["episode_id", "perm_id", "sex", "dob", "start_date", "start_type", "end_date", "end_type"]
    return persons.contradictory_histories(
        updates.apply_winners(eps, updates.winning_updates(checked), columns)
    )


def population_as_known_on_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The yearly population as the register gave it at the end of each past quarter,
    to see how far late reports still change published figures."""
    changes = read_episode_updates(spark, source_dir)
    shown = history.known_quarters(raw_episodes(spark, source_dir), changes)
    columns = ["episode_id", "perm_id", "start_date", "end_date", "year", "recorded_at"]
    eps = stored(typed(spark, source_dir).select(*columns))
    return history.population_as_known_on(eps, changes, *(shown or (0, 0)))


def reporting_breaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which the number of episodes reported from a bairro changed level."""
    return reporting.reporting_breaks(typed(spark, source_dir))
