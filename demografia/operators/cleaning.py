"""Typing, validation and repair of the raw episode export.

Cleaning keeps one row per ``episode_id`` (re-delivered copies are identical
in every column), rejects rows whose start date is missing or invalid or
whose end date is invalid or before the start (see ``quarantine_episodes``),
and derives:

- ``bairro``: the first four characters of ``household``;
- ``latitude``: parsed, nulls filled with the bairro's mean parsed latitude,
  *then* clipped to [-90, 90], so out-of-range values enter the mean;
- ``longitude``: parsed, clipped to [-180, 180] *first*, then nulls filled
  with the bairro's mean clipped longitude (the opposite order to latitude,
  kept on purpose so figures stay comparable with earlier dashboards);
- ``age_days`` and ``age`` (365-day years, floored) on a reference date;
- ``year``: the year of ``start_date``; the export's own year is ignored.

Only ``dob`` tolerates junk (it becomes null). Codes (sex, start and end
types) stay exactly as delivered.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demografia.functions.calendar import DEFAULT_AS_OF, age_days, age_years
from demografia.functions.parsing import is_blank, parse_iso_date, parse_number
from demografia.session import stored

# Output columns of the cleaned episode table, in order.
CLEAN_COLUMNS = [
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
    "age_days",
    "age",
    "year",
]

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ["start_missing", "start_invalid", "end_invalid", "end_before_start"]

BAIRRO_WIDTH = 4


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; null stays null (``least``/``greatest`` would
    turn a null into a bound)."""
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def deduplicate_episodes(raw: DataFrame) -> DataFrame:
    """One row per ``episode_id``. Copies are identical, so any one is kept.

    The rows are hash-partitioned on ``episode_id`` first (unique up to
    copies, so never skewed) and de-duplicated after the shuffle: copies are
    rare, so a map-side partial de-duplication would sort every row to remove
    almost none. Column pruning keeps the shuffle as narrow as the query, and
    later joins on ``episode_id`` reuse the partitioning.
    """
    return raw.repartition("episode_id").dropDuplicates(["episode_id"])


def with_reject_reason(episodes: DataFrame) -> DataFrame:
    """Add parsed ``start_d``/``end_d`` and ``reject_reason`` (null = kept).

    The dates are parsed in their own projection and the reason refers to
    the parsed columns, so each text is parsed once per row.
    """
    parsed = episodes.withColumns(
        {"start_d": parse_iso_date("start_date"), "end_d": parse_iso_date("end_date")}
    )
    start_d, end_d = F.col("start_d"), F.col("end_d")
    reason = (
        F.when(is_blank("start_date"), F.lit("start_missing"))
        .when(start_d.isNull(), F.lit("start_invalid"))
        .when(F.col("end_date").isNotNull() & end_d.isNull(), F.lit("end_invalid"))
        .when(end_d < start_d, F.lit("end_before_start"))
    )
    return parsed.withColumn("reject_reason", reason)


def quarantine_episodes(raw: DataFrame) -> DataFrame:
    """Distinct rejected episodes with the first reason that applies and the
    export's own text, so they can be fixed at source.

    Columns: episode_id, reason, raw_start_date, raw_end_date.
    """
    checked = with_reject_reason(deduplicate_episodes(raw))
    return checked.filter(F.col("reject_reason").isNotNull()).select(
        "episode_id",
        F.col("reject_reason").alias("reason"),
        F.col("start_date").alias("raw_start_date"),
        F.col("end_date").alias("raw_end_date"),
    )


def type_episode_rows(rows: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Row-local typing of accepted export rows (no dedupe, no fills).

    Coordinates are parsed but neither clipped nor filled. Works on batch
    and streaming frames alike. Keeps ``recorded_at``.
    """
    checked = with_reject_reason(rows).filter(F.col("reject_reason").isNull())
    parsed = checked.select(
        "episode_id",
        "perm_id",
        "sex",
        parse_iso_date("dob").alias("dob"),
        "household",
        F.substring("household", 1, BAIRRO_WIDTH).alias("bairro"),
        parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
        F.col("start_d").alias("start_date"),
        "start_type",
        F.col("end_d").alias("end_date"),
        "end_type",
        "recorded_at",
    )
    days = age_days(F.col("dob"), as_of)
    return parsed.select(
        *[c for c in parsed.columns if c != "recorded_at"],
        days.alias("age_days"),
        age_years(days).alias("age"),
        F.year("start_date").alias("year"),
        "recorded_at",
    )


def typed_episodes(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Accepted, de-duplicated, typed episodes with *unrepaired* coordinates.

    Every column except latitude and longitude equals ``clean_episodes``;
    queries that do not use coordinates start here and skip the bairro
    means entirely.
    """
    return type_episode_rows(deduplicate_episodes(raw), as_of)


def coordinate_means(typed: DataFrame) -> DataFrame:
    """Per non-null bairro: mean parsed latitude (outliers included), mean
    clipped longitude and the number of kept episodes.

    A partial (map-side) aggregate, so a bairro holding a large share of the
    rows costs no more than any other.
    """
    return (
        typed.filter(F.col("bairro").isNotNull())
        .groupBy("bairro")
        .agg(
            F.avg("latitude").alias("mean_latitude"),
            F.avg(clip(F.col("longitude"), -180.0, 180.0)).alias("mean_longitude"),
            F.count(F.lit(1)).alias("episodes"),
        )
    )


def repair_coordinates(typed: DataFrame) -> DataFrame:
    """Fill and clip coordinates with the bairro means (see module notes).

    The typed episodes are read twice, for the means and for the rows, so they
    are stored first. The means are stored too, so that Spark knows their size
    and need not shuffle the episodes for this join.
    """
    typed = stored(typed)
    means = stored(coordinate_means(typed).select("bairro", "mean_latitude", "mean_longitude"))
    joined = typed.join(means, "bairro", "left")
    lon_clipped = clip(F.col("longitude"), -180.0, 180.0)
    return joined.withColumns(
        {
            "latitude": clip(F.coalesce(F.col("latitude"), F.col("mean_latitude")), -90.0, 90.0),
            "longitude": F.coalesce(lon_clipped, F.col("mean_longitude")),
        }
    ).drop("mean_latitude", "mean_longitude")


def clean_episodes(
    raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, columns: Sequence[str] | None = None
) -> DataFrame:
    """The cleaned episode table (``CLEAN_COLUMNS``) from the raw export.

    With ``columns``, all episodes have just these, and only what they need is
    shuffled and stored on the way.
    """
    typed = typed_episodes(raw, as_of)
    if columns is not None:
        typed = typed.select(*dict.fromkeys([*columns, "bairro", "latitude", "longitude"]))
    return repair_coordinates(typed).select(*(columns or CLEAN_COLUMNS))


# ---------------------------------------------------------------------------
# DuckDB statements of the same rules, used to test the Spark plans.

SQL_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
SQL_NUMBER_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def sql_parse_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{SQL_DATE_PATTERN}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


def sql_parse_number(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{SQL_NUMBER_PATTERN}') "
        f"AND isfinite(TRY_CAST({col} AS DOUBLE)) THEN TRY_CAST({col} AS DOUBLE) END"
    )


def sql_clip(expr: str, lo: float, hi: float) -> str:
    return f"CASE WHEN ({expr}) < {lo} THEN {lo} WHEN ({expr}) > {hi} THEN {hi} ELSE ({expr}) END"


# Distinct episodes with parsed dates and the first reject reason.
CHECKED_EPISODES_SQL = f"""
SELECT *,
       CASE WHEN start_date IS NULL OR regexp_full_match(start_date, '\\s*') THEN 'start_missing'
            WHEN start_d IS NULL THEN 'start_invalid'
            WHEN end_date IS NOT NULL AND end_d IS NULL THEN 'end_invalid'
            WHEN end_d < start_d THEN 'end_before_start' END AS reject_reason
FROM (
  SELECT *, {sql_parse_date('start_date')} AS start_d, {sql_parse_date('end_date')} AS end_d
  FROM residency_episodes
  QUALIFY row_number() OVER (PARTITION BY episode_id) = 1
)
"""

QUARANTINE_EPISODES_SQL = f"""
SELECT episode_id, reject_reason AS reason, start_date AS raw_start_date, end_date AS raw_end_date
FROM ({CHECKED_EPISODES_SQL})
WHERE reject_reason IS NOT NULL
"""

# Accepted episodes, typed, coordinates parsed but not repaired.
TYPED_EPISODES_SQL = f"""
SELECT episode_id, perm_id, sex, {sql_parse_date('dob')} AS dob, household,
       substr(household, 1, 4) AS bairro,
       {sql_parse_number('latitude')} AS latitude,
       {sql_parse_number('longitude')} AS longitude,
       start_d AS start_date, start_type, end_d AS end_date, end_type,
       CAST(year(start_d) AS INTEGER) AS year, recorded_at
FROM ({CHECKED_EPISODES_SQL})
WHERE reject_reason IS NULL
"""

BAIRRO_COORDINATE_MEANS_SQL = f"""
SELECT bairro, avg(latitude) AS mean_latitude,
       avg({sql_clip('longitude', -180.0, 180.0)}) AS mean_longitude,
       CAST(count(*) AS BIGINT) AS episodes
FROM ({TYPED_EPISODES_SQL})
WHERE bairro IS NOT NULL
GROUP BY bairro
"""

CLEAN_EPISODES_SQL = f"""
SELECT t.episode_id, t.perm_id, t.sex, t.dob, t.household, t.bairro,
       {sql_clip('coalesce(t.latitude, m.mean_latitude)', -90.0, 90.0)} AS latitude,
       coalesce({sql_clip('t.longitude', -180.0, 180.0)}, m.mean_longitude) AS longitude,
       t.start_date, t.start_type, t.end_date, t.end_type,
       CAST(date_diff('day', t.dob, DATE '2020-07-01') AS INTEGER) AS age_days,
       CAST(floor(date_diff('day', t.dob, DATE '2020-07-01') / 365.0) AS INTEGER) AS age,
       t.year
FROM ({TYPED_EPISODES_SQL}) t
LEFT JOIN ({BAIRRO_COORDINATE_MEANS_SQL}) m ON t.bairro = m.bairro
"""


def over_clean_episodes(body: str) -> str:
    """A DuckDB statement evaluated with ``clean_episodes`` in scope."""
    return f"WITH clean_episodes AS ({CLEAN_EPISODES_SQL}) SELECT * FROM ({body})"
