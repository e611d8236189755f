"""Shared starting points of the jobs: the export and its cleaned forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from demografia.operators.cleaning import (
    clean_episodes,
    deduplicate_episodes,
    type_episode_rows,
    typed_episodes,
)
from demografia.operators.overview import overview_rows
from demografia.operators.population import census_axis, overlapping
from demografia.session import path_version
from demografia.sources.tables import read_episode_export, table_path


def raw_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_episode_export(spark, source_dir)


def typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned episodes without the coordinate repair (for queries that do
    not read coordinates: no bairro-means pass)."""
    return typed_episodes(raw_episodes(spark, source_dir))


def accepted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed episodes with re-delivered copies still in: for counts of distinct
    people, which copies do not change. Nothing is shuffled."""
    return type_episode_rows(raw_episodes(spark, source_dir))


def in_window(spark: SparkSession, source_dir: str, year: int, half: int) -> DataFrame:
    """Typed episodes touching a half-year window, one row each. Copies agree
    on the window, so only episodes inside it are shuffled."""
    return deduplicate_episodes(overlapping(accepted(spark, source_dir), year, half))


def in_overview(spark: SparkSession, source_dir: str, year: int, half: int) -> DataFrame:
    """Typed episodes that count in the overview of a half-year, one row each."""
    return deduplicate_episodes(overview_rows(accepted(spark, source_dir), year, half))


def cleaned(spark: SparkSession, source_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return clean_episodes(raw_episodes(spark, source_dir), columns=columns)


# Year axes already computed in this application, keyed by export version.
_AXES: dict[tuple, list[int]] = {}


def axis(spark: SparkSession, source_dir: str) -> list[int]:
    """The year axis, read from accepted rows without de-duplication
    (copies cannot change a set of years), so no shuffle of the episodes.

    The axis is remembered for the export's current version (modification
    time, size and file count), so jobs of one application scan for it once
    and a changed export is read again.
    """
    path = table_path(source_dir, "residency_episodes")
    key = (spark.sparkContext.applicationId, path, path_version(spark, path))
    if key not in _AXES:
        _AXES[key] = census_axis(type_episode_rows(raw_episodes(spark, source_dir)))
    return list(_AXES[key])


def selected_period(spark: SparkSession, source_dir: str) -> tuple[int, int]:
    """The dashboard's initial selection: first axis year, half 1."""
    years = axis(spark, source_dir)
    if not years:
        raise ValueError("no accepted episodes: nothing to select")
    return years[0], 1
