"""Streaming readers for the export and the visit updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demografia.session import path_is_directory
from demografia.sources.tables import EPISODE_EXPORT_SCHEMA, EPISODE_UPDATE_SCHEMA


def _stream_path(spark: SparkSession, path: str) -> str:
    """A directory streams every file that lands in it; a single file is
    read through a one-name glob (file sources need a pattern or folder)."""
    if path_is_directory(spark, path):
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


def _read(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def episode_export_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw episode rows as they land under ``path``, with the declared schema."""
    return _read(spark, path, EPISODE_EXPORT_SCHEMA, max_files_per_trigger)


def episode_update_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Visit updates as they land under ``path``, with the declared schema."""
    return _read(spark, path, EPISODE_UPDATE_SCHEMA, max_files_per_trigger)
