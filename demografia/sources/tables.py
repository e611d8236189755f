"""Declared schemas and readers for the episode export, updates and forms.

The export keeps every value except the row key and the capture time as raw
text, so typing and validation happen in one place (``operators.cleaning``)
instead of inside a reader's type inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw residency episode export: key and capture time typed, the rest text.
EPISODE_EXPORT_SCHEMA = StructType(
    [
        StructField("episode_id", LongType()),
        StructField("perm_id", StringType()),
        StructField("sex", StringType()),
        StructField("dob", StringType()),
        StructField("household", StringType()),
        StructField("latitude", StringType()),
        StructField("longitude", StringType()),
        StructField("start_date", StringType()),
        StructField("start_type", StringType()),
        StructField("end_date", StringType()),
        StructField("end_type", StringType()),
        StructField("year", IntegerType()),
        StructField("recorded_at", TimestampNTZType()),
    ]
)

# Changes to episodes reported by later visits.
EPISODE_UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("episode_id", LongType()),
        StructField("round_no", IntegerType()),
        StructField("visit_date", DateType()),
        StructField("change", StringType()),
        StructField("end_date", StringType()),
        StructField("end_type", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

# Rows submitted for scoring by the age, birth and death models.
PERSON_FORM_SCHEMA = StructType(
    [
        StructField("form_id", LongType()),
        StructField("submitted_at", TimestampNTZType()),
        StructField("dob", DateType()),
        StructField("sex", StringType()),
        StructField("bairro", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("year", IntegerType()),
        StructField("age", IntegerType()),
        StructField("household_size", LongType()),
    ]
)


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside an export folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_episode_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw residency episodes, exactly as exported."""
    return spark.read.schema(EPISODE_EXPORT_SCHEMA).parquet(
        table_path(source_dir, "residency_episodes")
    )


def read_episode_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visit updates (closes, reopens, voids) in their delivered form."""
    return spark.read.schema(EPISODE_UPDATE_SCHEMA).parquet(
        table_path(source_dir, "episode_updates")
    )


def read_person_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forms submitted for scoring."""
    return spark.read.schema(PERSON_FORM_SCHEMA).parquet(table_path(source_dir, "person_forms"))
