"""Jobs of the population forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demografia.models import forecast
from demografia.plans.inputs import typed
from demografia.session import stored


def _table(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_training_table(typed(spark, source_dir))


def forecast_training_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes started per bairro and year with the previous count."""
    return _table(spark, source_dir)


def forecast_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train-test assignment of the training table."""
    return forecast.forecast_split(_table(spark, source_dir))


def forecast_coefficients_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares coefficients of the pooled trend (fails without training rows)."""
    return forecast.least_squares_coefficients(
        forecast.with_split(_table(spark, source_dir)).filter("NOT is_test")
    )


def last_observation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lag value the dashboard's forecast holds fixed."""
    return forecast.last_observation(_table(spark, source_dir))


def population_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-year forecast with the lag held at the last observation."""
    table = stored(_table(spark, source_dir))
    model = forecast.fit_population_trend(table)
    lag = forecast.last_observation(table).first()["population"]
    return forecast.population_forecast(spark, model, int(lag))


def bairro_forecast_recursive_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-bairro forecast feeding each year's prediction into the next."""
    table = stored(_table(spark, source_dir))
    return forecast.bairro_forecast_recursive(forecast.fit_population_trend(table), table)


def forecast_actual_vs_predicted_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out rows beside their predictions."""
    table = stored(_table(spark, source_dir))
    return forecast.forecast_actual_vs_predicted(forecast.fit_population_trend(table), table)


def forecast_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out error of the trend."""
    table = stored(_table(spark, source_dir))
    return forecast.forecast_metrics(forecast.fit_population_trend(table), table)
