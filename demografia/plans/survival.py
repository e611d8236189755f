"""Jobs behind the dashboard's survival tab."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demografia.models import hazards
from demografia.operators import exits, survival
from demografia.plans.inputs import typed


def survival_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-limit curve of days from episode start to death."""
    return survival.survival_curve(typed(spark, source_dir))


def survival_curve_by_sex_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The survival curve separately for women and men."""
    return survival.survival_curve_by_sex(typed(spark, source_dir))


def survival_open_censored_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survival curve censoring open episodes at 2023-12-31."""
    return survival.survival_open_censored(typed(spark, source_dir))


def median_survival_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median days to death read off the dashboard's curve."""
    return survival.median_survival_time(survival.survival_curve(typed(spark, source_dir)))


def death_hazard_ratios_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How age, sex and having moved in change the risk of death."""
    return hazards.death_hazard_ratios(typed(spark, source_dir))


def exit_incidence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of having left a household by death, by migration or otherwise."""
    return exits.exit_incidence(typed(spark, source_dir))
