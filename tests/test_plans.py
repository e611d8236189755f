"""Plan shapes: every query stays in the JVM (no Python evaluation node),
scans read only the columns they need, and the mid-year series is one pass
over the export, not a scan per year."""

from __future__ import annotations

import re

import pytest
from demografia.plans import dashboard, register
from demografia.plans import survival as survival_jobs
from demografia.plans.inputs import typed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    dashboard.population_by_year_job,
    dashboard.bairro_population_by_year_job,
    dashboard.overview_all_periods_job,
    dashboard.household_sizes_job,
    dashboard.population_pyramid_job,
    dashboard.crude_rates_by_year_job,
    dashboard.person_years_by_age_band_job,
    register.clean_episodes_job,
    register.apply_episode_updates_job,
    register.overlapping_residence_job,
    register.person_timelines_job,
    survival_jobs.survival_curve_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_population_series_is_one_pass(spark, data_dir):
    df = dashboard.population_by_year_job(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = dashboard.household_sizes_job(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<perm_id:string,household:string,start_date:string,end_date:string>" in plan


COUNTS_OF_PEOPLE = [
    dashboard.crude_rates_by_year_job,
    dashboard.bairro_rates_by_year_job,
    dashboard.smoothed_bairro_rates_job,
]


@pytest.mark.parametrize("job", COUNTS_OF_PEOPLE, ids=[j.__name__ for j in COUNTS_OF_PEOPLE])
def test_people_are_counted_without_a_table_of_them(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "Window" in plan and not re.search(r"Aggregate\(keys=\[[^\]]*perm_id", plan)


def test_dates_are_read_without_a_format(spark, data_dir):
    assert "gettimestamp" not in _plan(typed(spark, f"{data_dir}/sf0.001")).lower()
