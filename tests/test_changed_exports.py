"""Jobs of one session when the export changes, and models kept apart."""

from __future__ import annotations

import shutil

import pytest
from demografia.operators.cleaning import clean_episodes
from demografia.plans import dashboard, forecasting, modelling, register
from demografia.plans.refresh import refresh_dashboard

TABLES = ["residency_episodes", "episode_updates", "person_forms"]

JOBS = [
    register.clean_episodes_job,
    register.overlapping_residence_job,
    register.apply_episode_updates_job,
    dashboard.population_by_year_job,
    dashboard.episode_household_size_job,
    dashboard.top_households_job,
    forecasting.population_forecast_job,
    forecasting.forecast_metrics_job,
    modelling.imputation_statistics_job,
    modelling.death_model_score_job,
]


def rows(df):
    """Sorted rows; doubles rounded, as sums depend on the order of rows."""
    plain = [[round(v, 6) if isinstance(v, float) else v for v in r] for r in df.collect()]
    return sorted(map(str, plain))


@pytest.fixture()
def export(data_dir, scratch_dir):
    for table in TABLES:
        shutil.copyfile(f"{data_dir}/sf0.001/{table}.parquet", f"{scratch_dir}/{table}.parquet")
    return scratch_dir


def test_a_replaced_export_is_read_again(spark, data_dir, export):
    before = {job: rows(job(spark, export)) for job in JOBS}
    shutil.copyfile(f"{data_dir}/odd/residency_episodes.parquet", f"{export}/residency_episodes.parquet")
    fresh = f"{export}/fresh"
    shutil.copytree(export, fresh, ignore=shutil.ignore_patterns("fresh"))
    for job in JOBS:
        after = rows(job(spark, export))
        assert after == rows(job(spark, fresh)), job.__name__
        assert after != before[job], job.__name__
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_the_refresh_leaves_scores_alone(spark, export):
    jobs = [
        modelling.death_model_score_job,
        modelling.death_model_report_job,
        modelling.death_confusion_matrix_job,
    ]
    before = [rows(job(spark, export)) for job in jobs]
    refresh_dashboard(spark, export)
    assert [rows(job(spark, export)) for job in jobs] == before


@pytest.mark.parametrize("job", ["birth_model_report_job", "death_model_report_job", "death_confusion_matrix_job"])
def test_a_model_fitted_for_its_report_cleans_the_episodes_once(spark, export, monkeypatch, job):
    cleaned, calls = modelling.cleaned, []
    monkeypatch.setattr(modelling, "cleaned", lambda *args: calls.append(args) or cleaned(*args))
    first = rows(getattr(modelling, job)(spark, export))
    assert len(calls) == 1
    assert rows(getattr(modelling, job)(spark, export)) == first  # with the saved model
