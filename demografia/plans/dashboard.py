"""Jobs behind the dashboard's population tab: the mid-year series and the
views of one selected half-year window.

Window jobs use the dashboard's initial selection (first axis year, half 1)
unless ``year`` and ``half`` are given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from demografia.functions.calendar import DEFAULT_AS_OF
from demografia.operators import (
    disclosure,
    hotspots,
    households,
    margins,
    migration,
    overview,
    projection,
    rates,
    regions,
    structure,
)
from demografia.operators import population as pop
from demografia.plans.inputs import accepted, axis, cleaned, in_overview, in_window, selected_period, typed
from demografia.session import dataset_folder, stored


def _period(spark, source_dir, year, half) -> tuple[int, int]:
    if year is None:
        return selected_period(spark, source_dir)[0], half
    return year, half


def population_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline series: distinct people resident on 1 July of every start year."""
    return pop.population_by_year(accepted(spark, source_dir), axis(spark, source_dir))


def approx_population_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline series with approximate distinct counts (very large registers)."""
    return pop.approx_population_by_year(accepted(spark, source_dir), axis(spark, source_dir))


def bairro_population_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline series broken down by bairro."""
    return pop.bairro_population_by_year(accepted(spark, source_dir), axis(spark, source_dir))


def population_on_date_job(
    spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Distinct people resident on one date (default 2020-07-01)."""
    return pop.population_on_date(accepted(spark, source_dir), day)


def window_population_job(
    spark: SparkSession, source_dir: str, year: int | None = None, half: int = 1
) -> DataFrame:
    """Episodes and distinct people touching a half-year window."""
    y, h = _period(spark, source_dir, year, half)
    return pop.window_population(in_window(spark, source_dir, y, h), y, h)


def approx_people_per_bairro_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct people ever recorded per bairro."""
    return pop.approx_people_per_bairro(typed(spark, source_dir))


def approx_age_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate age quartiles per bairro."""
    return pop.approx_age_quantiles(typed(spark, source_dir))


# --- Selected half-year window -------------------------------------------


def demographic_overview_job(
    spark: SparkSession, source_dir: str, year: int | None = None, half: int = 1
) -> DataFrame:
    """The six headline figures of the selected half-year."""
    y, h = _period(spark, source_dir, year, half)
    return overview.demographic_overview(in_overview(spark, source_dir, y, h), y, h)


def key_metrics_job(
    spark: SparkSession, source_dir: str, year: int | None = None, half: int = 1
) -> DataFrame:
    """Four headline figures in long form with the largest marked."""
    y, h = _period(spark, source_dir, year, half)
    return overview.key_metrics(overview.demographic_overview(in_overview(spark, source_dir, y, h), y, h))


def household_population_job(
    spark: SparkSession, source_dir: str, year: int | None = None, half: int = 1
) -> DataFrame:
    """Episodes with a known person per household in the window."""
    y, h = _period(spark, source_dir, year, half)
    return households.household_population(in_window(spark, source_dir, y, h), y, h)


def household_sizes_job(
    spark: SparkSession, source_dir: str, year: int | None = None, half: int = 1
) -> DataFrame:
    """Distinct people per household in the window."""
    y, h = _period(spark, source_dir, year, half)
    return households.household_sizes(accepted(spark, source_dir), y, h)


def episode_household_size_job(
    spark: SparkSession, source_dir: str, year: int | None = None, half: int = 1
) -> DataFrame:
    """Every episode with its household's size in the window."""
    y, h = _period(spark, source_dir, year, half)
    eps = typed(spark, source_dir)
    return households.episode_household_size(eps, households.household_sizes(eps, y, h))


def household_spells_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every household's size over its whole history, as periods of equal size."""
    return households.household_spells(accepted(spark, source_dir))


def top_households_job(
    spark: SparkSession, source_dir: str, year: int | None = None, half: int = 1, k: int = 10
) -> DataFrame:
    """The k largest households of the window."""
    y, h = _period(spark, source_dir, year, half)
    return households.top_households(households.household_sizes(accepted(spark, source_dir), y, h), k)


def household_size_distribution_job(
    spark: SparkSession, source_dir: str, year: int | None = None, half: int = 1
) -> DataFrame:
    """Number of households of each size in the window."""
    y, h = _period(spark, source_dir, year, half)
    return households.household_size_distribution(
        households.household_sizes(accepted(spark, source_dir), y, h)
    )


def sex_distribution_job(
    spark: SparkSession, source_dir: str, year: int | None = None, half: int = 1
) -> DataFrame:
    """Episodes per sex in the window with shares, for the pie chart."""
    y, h = _period(spark, source_dir, year, half)
    return structure.sex_distribution(typed(spark, source_dir), y, h)


def population_pyramid_job(
    spark: SparkSession, source_dir: str, year: int | None = None, half: int = 1
) -> DataFrame:
    """Episodes by five-year band and sex in the window."""
    y, h = _period(spark, source_dir, year, half)
    return structure.population_pyramid(in_window(spark, source_dir, y, h), y, h)


def migration_trend_job(
    spark: SparkSession, source_dir: str, through_year: int | None = None
) -> DataFrame:
    """Yearly migration flows up to the selected year."""
    y = through_year if through_year is not None else selected_period(spark, source_dir)[0]
    return migration.migration_trend(typed(spark, source_dir), y)


# --- All-time views -----------------------------------------------------


def overview_all_periods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The overview of every selectable year and half, written as a table
    (replaced on rerun) and read back."""
    table = overview.overview_all_periods(typed(spark, source_dir), axis(spark, source_dir))
    path = dataset_folder(spark, source_dir, "overview_all_periods")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("year", "half")


def annual_flows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly in- and out-migration in long form, over all time."""
    return migration.annual_flows(typed(spark, source_dir))


def events_dated_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Births, migrations and deaths by the calendar year of the event."""
    return migration.events_dated_by_year(typed(spark, source_dir))


def population_by_location_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes per repaired coordinate pair, for the map."""
    return migration.population_by_location(cleaned(spark, source_dir))


# --- Rates ----------------------------------------------------------------


def crude_rates_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Births, deaths and migrations per 1,000 mid-year residents."""
    return rates.crude_rates_by_year(typed(spark, source_dir), axis(spark, source_dir))


def person_years_by_age_band_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person-time and deaths by calendar year and five-year age band."""
    return rates.person_years_by_age_band(typed(spark, source_dir))


def life_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Life expectancy and the risk of death by age, for each calendar year."""
    return rates.life_table(stored(typed(spark, source_dir).select("dob", "start_date", "end_date", "end_type")))


def bairro_rates_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth and death rates of each bairro and year, to compare neighbourhoods."""
    return rates.bairro_rates_by_year(typed(spark, source_dir), axis(spark, source_dir))


def smoothed_bairro_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Death rates that can be compared between small and large bairros."""
    return rates.smoothed_bairro_rates(bairro_rates_by_year_job(spark, source_dir))


def bairro_migration_flows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between bairros, and real in- and out-migration, per year."""
    return migration.bairro_migration_flows(typed(spark, source_dir))


def projected_pyramid_job(
    spark: SparkSession, source_dir: str, year: int = projection.DEFAULT_YEAR
) -> DataFrame:
    """Population by age and sex five years after ``year``, to plan schools and clinics."""
    return projection.projected_pyramid(accepted(spark, source_dir), year)


def multiregional_projection_job(
    spark: SparkSession, source_dir: str, year: int = projection.DEFAULT_YEAR
) -> DataFrame:
    """Each bairro's population by age and sex up to twenty years after ``year``."""
    return regions.multiregional_projection(accepted(spark, source_dir), year)


def death_hotspots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas with more deaths than the time people lived there explains."""
    return hotspots.death_hotspots(cleaned(spark, source_dir))


# --- Publication ------------------------------------------------------------


def public_extract_job(
    spark: SparkSession, source_dir: str, k: int = disclosure.MIN_PEOPLE
) -> DataFrame:
    """Counts in which no group of fewer than ``k`` people stands out, written as
    a table apart from the register (replaced on rerun) and read back."""
    extract = disclosure.public_extract(typed(spark, source_dir), k)
    path = dataset_folder(spark, source_dir, "public_extract")
    extract.write.mode("overwrite").parquet(path)
    return spark.read.schema(extract.schema).parquet(path)


def published_margins_job(
    spark: SparkSession, source_dir: str, k: int = disclosure.MIN_PEOPLE
) -> DataFrame:
    """Yearly resident counts by sex, age and bairro with all their totals, from which
    no count below ``k`` can be worked out. Written apart from the register."""
    counts = margins.resident_counts(typed(spark, source_dir), axis(spark, source_dir))
    table = margins.published_margins(counts, k)
    path = dataset_folder(spark, source_dir, "published_margins")
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)
