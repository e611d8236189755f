"""The nightly refresh: clean, apply updates, rewrite every dashboard table.

One run reads the raw export and the visit updates and writes, to a new folder
in the shared storage:

- the cleaned table (partitioned by start year) and the quarantine;
- the current episode table (cleaned columns with updates merged) and the
  rejected updates;
- every dashboard table, computed from the current episodes: the mid-year
  series (overall, by bairro), the overview of every period, the selected
  window's views (households, sexes, pyramid, key metrics), migration and
  dated events, the map, person timelines and overlaps, survival curves,
  the forecast tables, rates and life tables, moves between bairros, the
  projected pyramid, and the tables for publication;
- the fitted age, birth and death models with their preprocessing.

Writing the cleaned and current tables and reading them back cuts the
lineage, so every dashboard table starts from stored files rather than
re-running the de-duplication and repair. ``dashboard_table`` reads a table of
the latest complete run; one that fails changes nothing for readers. The result
lists the written tables with their row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demografia.models import boosted, death, forecast, hazards
from demografia.operators import (
    cleaning,
    disclosure,
    exits,
    households,
    margins,
    migration,
    overview,
    persons,
    population,
    profiling,
    projection,
    rates,
    structure,
    survival,
    updates,
)
from demografia.plans.publishing import latest_published, publish
from demografia.plans.register import read_clean_table
from demografia.session import dataset_folder, stored
from demografia.sources.tables import read_episode_export, read_episode_updates


def refresh_dashboard(
    spark: SparkSession,
    source_dir: str,
    year: int | None = None,
    half: int = 1,
    fit_models: bool = True,
) -> DataFrame:
    """Run the nightly refresh; returns (table, rows, path) per written table.

    An export without accepted episodes is refused."""
    written: list[tuple[str, int, str]] = []

    def write_all(folder: str) -> None:
        written.extend(_write_tables(spark, source_dir, folder, year, half, fit_models))

    publish(spark, dataset_folder(spark, source_dir, "dashboard"), write_all)
    return spark.createDataFrame(written, "table string, rows bigint, path string")


def dashboard_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the latest complete refresh of this export."""
    folder = latest_published(spark, dataset_folder(spark, source_dir, "dashboard"))
    if folder is None:
        raise ValueError(f"no dashboard tables of {source_dir}: run refresh_dashboard first")
    return spark.read.parquet(f"{folder}/{name}")


def _write_tables(
    spark: SparkSession, source_dir: str, folder: str, year: int | None, half: int, fit_models: bool
) -> list[tuple[str, int, str]]:
    written: list[tuple[str, int, str]] = []

    def write(name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        path = f"{folder}/{name}"
        if partition_by:
            df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
            table = read_clean_table(spark, path, df.schema).select(*df.columns)
        else:
            df.write.parquet(path)
            table = spark.read.schema(df.schema).parquet(path)
        written.append((name, table.count(), path))
        return table

    raw = read_episode_export(spark, source_dir)
    clean = write("clean_episodes", cleaning.clean_episodes(raw), partition_by="year")
    write("quarantine_episodes", cleaning.quarantine_episodes(raw))

    checked = stored(updates.checked_updates(read_episode_updates(spark, source_dir), clean))
    current = updates.apply_winners(clean, updates.winning_updates(checked), cleaning.CLEAN_COLUMNS)
    current = write("current_episodes", current)
    write("rejected_updates", updates.rejected_updates(checked))

    axis = population.census_axis(current)
    if not axis:
        raise ValueError(f"no accepted episodes in {source_dir}: the dashboard stays as it is")
    y = axis[0] if year is None else year

    write("population_by_year", population.population_by_year(current, axis))
    write("bairro_population_by_year", population.bairro_population_by_year(current, axis))
    write("overview_all_periods", overview.overview_all_periods(current, axis))
    write("key_metrics", overview.key_metrics(overview.demographic_overview(current, y, half)))
    sizes = write("household_sizes", households.household_sizes(current, y, half))
    write("household_population", households.household_population(current, y, half))
    write("top_households", households.top_households(sizes))
    write("household_size_distribution", households.household_size_distribution(sizes))
    write("sex_distribution", structure.sex_distribution(current, y, half))
    write("population_pyramid", structure.population_pyramid(current, y, half))
    write("migration_trend", migration.migration_trend(current, y))
    write("annual_flows", migration.annual_flows(current))
    write("events_dated_by_year", migration.events_dated_by_year(current))
    write("population_by_location", migration.population_by_location(current))
    write("person_timelines", persons.person_timelines(current))
    write("overlapping_residence", persons.overlapping_residence(current))
    write("category_levels", profiling.category_levels(current))
    curve = write("survival_curve", survival.survival_curve(current))
    write("survival_curve_by_sex", survival.survival_curve_by_sex(current))
    write("survival_open_censored", survival.survival_open_censored(current))
    write("median_survival_time", survival.median_survival_time(curve))

    write("exit_incidence", exits.exit_incidence(current))
    write("death_hazard_ratios", hazards.death_hazard_ratios(current))

    write("crude_rates_by_year", rates.crude_rates_by_year(current, axis))
    write("person_years_by_age_band", rates.person_years_by_age_band(current))
    write("life_table", rates.life_table(current))
    by_bairro = write("bairro_rates_by_year", rates.bairro_rates_by_year(current, axis))
    write("smoothed_bairro_rates", rates.smoothed_bairro_rates(by_bairro))
    write("bairro_migration_flows", migration.bairro_migration_flows(current))
    write("projected_pyramid", projection.projected_pyramid(current, projection.DEFAULT_YEAR))
    write("household_spells", households.household_spells(current))
    write("public_extract", disclosure.public_extract(current))
    write("published_margins", margins.published_margins(margins.resident_counts(current, axis)))

    table = write("forecast_training_table", forecast.forecast_training_table(current))
    trend = forecast.fit_population_trend(table)
    write("forecast_coefficients", forecast.model_frame(spark, trend))
    lag = forecast.last_observation(table).first()["population"]
    write("population_forecast", forecast.population_forecast(spark, trend, int(lag)))
    write("bairro_forecast_recursive", forecast.bairro_forecast_recursive(trend, table))
    write("forecast_metrics", forecast.forecast_metrics(trend, table))

    if fit_models:
        for kind, rows in (("age", boosted.age_model_rows(current)), ("birth", boosted.birth_model_rows(current))):
            fitted, data = boosted.fit_boosted(kind, rows)
            boosted.save(fitted, spark, f"{folder}/models/{kind}")
            write(f"{kind}_model_summary", boosted.training_summary(spark, fitted, data))
        model, data, fitted_lr = death.fit_death_model(death.death_model_rows(current, sizes))
        death.save(model, fitted_lr, spark, f"{folder}/models/death")
        write("death_model_coefficients", death.coefficients_frame(spark, model))

    return written
