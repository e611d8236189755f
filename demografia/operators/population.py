"""Resident population: mid-year series, snapshots, windows and approximations.

Residence on a census date uses the snapshot rule (started on or before the
day, not ended on it); windows use the overlap rule (touching the window,
both ends included). "Population" means distinct non-null ``perm_id`` here,
unlike the episode counts of the household and structure views.

The year axis holds every year in which some accepted episode starts, and
only those; a year stays on the axis even when nobody is resident on its
1 July. Because start dates are four-digit years, the axis has at most
10,000 entries, so it is collected to the driver and broadcast.

Mid-year series avoid a range join of episodes against years: each episode
is expanded to exactly the census years it covers (an equi-join form), so
the work is proportional to person-years. Exact counts leave out the years that
an earlier episode of the same person covers before they expand, so they need
no memory of the people already counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from demografia.functions.calendar import census_day, half_window, overlaps_window, resident_on
from demografia.operators.cleaning import over_clean_episodes

# Relative standard deviation asked of HyperLogLog++ for approximate counts.
APPROX_RSD = 0.01
# Rank accuracy asked of the quantile sketch (relative error 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def census_axis(episodes: DataFrame) -> list[int]:
    """Sorted distinct start years. Copies do not change the set, so callers
    may pass accepted rows that are not yet de-duplicated."""
    years = episodes.select("year").distinct().collect()
    return sorted(r["year"] for r in years if r["year"] is not None)


def first_axis_year(episodes: DataFrame) -> int:
    """Earliest start year: the dashboard's initial year selection."""
    first = episodes.agg(F.min("year")).first()[0]
    if first is None:
        raise ValueError("no accepted episodes: the year axis is empty")
    return int(first)


def axis_frame(spark: SparkSession, axis: list[int]) -> DataFrame:
    """The axis as a one-column local relation (bounded, so broadcast)."""
    schema = StructType([StructField("year", IntegerType(), False)])
    return F.broadcast(spark.createDataFrame([(y,) for y in axis], schema))


def census_range(start: Column, end: Column, first_year: int, last_year: int) -> tuple[Column, Column]:
    """First and last year in ``[first_year, last_year]`` on whose 1 July the
    episode is resident; the first is greater when there are none."""
    first_cover = F.year(start) + (start > census_day(F.year(start))).cast("int")
    last_cover = F.when(end.isNull(), F.lit(last_year)).otherwise(
        F.year(end) - (end <= census_day(F.year(end))).cast("int")
    )
    return F.greatest(first_cover, F.lit(first_year)), F.least(last_cover, F.lit(last_year))


def census_years(start: Column, end: Column, first_year: int, last_year: int) -> Column:
    """Array of the census years ``y`` in ``[first_year, last_year]`` on whose
    1 July the episode is resident; null when there are none."""
    lo, hi = census_range(start, end, first_year, last_year)
    # sequence() counts down when lo > hi, so guard the empty case.
    return F.when(lo <= hi, F.sequence(lo, hi))


def resident_person_years(episodes: DataFrame, axis: list[int], *keys: str) -> DataFrame:
    """``(*keys, year, perm_id)`` for every axis year on whose 1 July the
    episode is resident, persons known only."""
    spark = episodes.sparkSession
    if not axis:
        return episodes.select(*keys, F.lit(None).cast("int").alias("year"), "perm_id").limit(0)
    expanded = episodes.filter(F.col("perm_id").isNotNull()).select(
        *keys,
        "perm_id",
        F.explode(census_years(F.col("start_date"), F.col("end_date"), axis[0], axis[-1])).alias(
            "year"
        ),
    )
    return expanded.join(axis_frame(spark, axis), "year", "left_semi")


def distinct_person_years(episodes: DataFrame, axis: list[int], *keys: str) -> DataFrame:
    """``resident_person_years`` without repeats, for exact counts of people.

    A person's stays are put in order, and each adds only the years after those
    already covered.
    """
    if not axis:
        return resident_person_years(episodes, axis, *keys)
    first, last = census_range(F.col("start_date"), F.col("end_date"), axis[0], axis[-1])
    stays = episodes.filter(F.col("perm_id").isNotNull()).select(
        *keys, "perm_id", first.alias("first"), last.alias("last")
    )
    earlier = Window.partitionBy(*keys, "perm_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    added = (
        stays.filter("first <= last")
        .withColumn("first", F.greatest("first", F.max("last").over(earlier) + 1))
        .filter("first <= last")
    )
    return added.select(
        *keys, "perm_id", F.explode(F.sequence("first", "last")).alias("year")
    ).join(axis_frame(episodes.sparkSession, axis), "year", "left_semi")


def population_by_year(episodes: DataFrame, axis: list[int] | None = None) -> DataFrame:
    """Distinct people resident on 1 July of each axis year, ascending.

    Columns: year, total_population.
    """
    axis = census_axis(episodes) if axis is None else axis
    counts = (
        distinct_person_years(episodes, axis)
        .groupBy("year")
        .agg(F.count("*").alias("total_population"))
    )
    return _zero_filled(episodes.sparkSession, axis, counts, "total_population")


def approx_population_by_year(
    episodes: DataFrame, axis: list[int] | None = None, rsd: float = APPROX_RSD
) -> DataFrame:
    """``population_by_year`` with HyperLogLog++ distinct counting: one
    sketch per year, merged map-side, no per-person shuffle.

    Columns: year, total_population.
    """
    axis = census_axis(episodes) if axis is None else axis
    counts = (
        resident_person_years(episodes, axis)
        .groupBy("year")
        .agg(F.approx_count_distinct("perm_id", rsd).alias("total_population"))
    )
    return _zero_filled(episodes.sparkSession, axis, counts, "total_population")


def _zero_filled(spark: SparkSession, axis: list[int], counts: DataFrame, col: str) -> DataFrame:
    return (
        axis_frame(spark, axis)
        .join(counts, "year", "left")
        .select("year", F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias(col))
        .orderBy("year")
    )


def bairro_population_by_year(episodes: DataFrame, axis: list[int] | None = None) -> DataFrame:
    """Distinct people resident on 1 July per bairro and axis year. A person
    resident in two bairros on that day counts in both.

    Columns: bairro, year, population.
    """
    axis = census_axis(episodes) if axis is None else axis
    return (
        distinct_person_years(episodes.filter(F.col("bairro").isNotNull()), axis, "bairro")
        .groupBy("bairro", "year")
        .agg(F.count("*").alias("population"))
    )


def population_on_date(episodes: DataFrame, day: dt.date) -> DataFrame:
    """Distinct people resident on ``day`` (0 if none). Columns: on_date,
    population."""
    d = F.lit(day)
    return (
        episodes.filter(resident_on(F.col("start_date"), F.col("end_date"), d))
        .agg(F.count_distinct("perm_id").alias("population"))
        .select(d.alias("on_date"), F.col("population").cast("bigint"))
    )


def overlapping(episodes: DataFrame, year: int, half: int) -> DataFrame:
    """Episodes touching half ``half`` of ``year`` (both ends included)."""
    first, last = half_window(year, half)
    return episodes.filter(
        overlaps_window(F.col("start_date"), F.col("end_date"), F.lit(first), F.lit(last))
    )


def window_population(episodes: DataFrame, year: int, half: int) -> DataFrame:
    """Overlapping episodes and distinct people in a half-year window.

    Columns: year, half, episodes, people.
    """
    return overlapping(episodes, year, half).agg(
        F.lit(year).alias("year"),
        F.lit(half).alias("half"),
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct("perm_id").alias("people"),
    )


def approx_people_per_bairro(episodes: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact episodes and approximate distinct people ever recorded per
    bairro. Columns: bairro, episodes, people."""
    return (
        episodes.filter(F.col("bairro").isNotNull())
        .groupBy("bairro")
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.approx_count_distinct("perm_id", rsd).alias("people"),
        )
    )


def approx_age_quantiles(episodes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of age per bairro from mergeable quantile
    sketches. Each quantile is an age that occurs in the bairro.

    Columns: bairro, n, q25, q50, q75.
    """
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return (
        episodes.filter(F.col("bairro").isNotNull() & F.col("age").isNotNull())
        .groupBy("bairro")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "bairro",
            "n",
            F.col("q")[0].cast("int").alias("q25"),
            F.col("q")[1].cast("int").alias("q50"),
            F.col("q")[2].cast("int").alias("q75"),
        )
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same rules.

POPULATION_BY_YEAR_SQL = over_clean_episodes(
    """
    SELECT a.year, CAST((SELECT count(DISTINCT e.perm_id) FROM clean_episodes e
                         WHERE e.start_date <= make_date(a.year, 7, 1)
                           AND (e.end_date IS NULL OR e.end_date > make_date(a.year, 7, 1)))
                        AS BIGINT) AS total_population
    FROM (SELECT DISTINCT year FROM clean_episodes) a
    ORDER BY a.year
    """
)

BAIRRO_POPULATION_BY_YEAR_SQL = over_clean_episodes(
    """
    SELECT e.bairro, a.year, CAST(count(DISTINCT e.perm_id) AS BIGINT) AS population
    FROM (SELECT DISTINCT year FROM clean_episodes) a
    JOIN clean_episodes e
      ON e.start_date <= make_date(a.year, 7, 1)
     AND (e.end_date IS NULL OR e.end_date > make_date(a.year, 7, 1))
    WHERE e.bairro IS NOT NULL AND e.perm_id IS NOT NULL
    GROUP BY e.bairro, a.year
    """
)

POPULATION_ON_DATE_SQL = over_clean_episodes(
    """
    SELECT DATE '2020-07-01' AS on_date, CAST(count(DISTINCT perm_id) AS BIGINT) AS population
    FROM clean_episodes
    WHERE start_date <= DATE '2020-07-01'
      AND (end_date IS NULL OR end_date > DATE '2020-07-01')
    """
)

# Window statements take the dashboard's initial selection: half 1 of the
# first axis year.
SELECTED_WINDOW_SQL = """
    (SELECT min(year) AS y, make_date(min(year), 1, 1) AS lo, make_date(min(year), 6, 30) AS hi
     FROM clean_episodes)
"""

WINDOW_POPULATION_SQL = over_clean_episodes(
    f"""
    SELECT CAST(w.y AS INTEGER) AS year, 1 AS half, CAST(count(e.episode_id) AS BIGINT) AS episodes,
           CAST(count(DISTINCT e.perm_id) AS BIGINT) AS people
    FROM {SELECTED_WINDOW_SQL} w
    LEFT JOIN clean_episodes e
      ON e.start_date <= w.hi AND (e.end_date IS NULL OR e.end_date >= w.lo)
    GROUP BY w.y
    """
)

APPROX_PEOPLE_PER_BAIRRO_EXACT_SQL = over_clean_episodes(
    """
    SELECT bairro, CAST(count(*) AS BIGINT) AS episodes, CAST(count(DISTINCT perm_id) AS BIGINT) AS people
    FROM clean_episodes WHERE bairro IS NOT NULL GROUP BY bairro
    """
)
