"""The CSV reader gives the parquet export's rows, and the nightly refresh
writes tables equal to the individual jobs over the current episodes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demografia.operators import cleaning, population, updates
from demografia.plans import refresh
from demografia.plans.refresh import dashboard_table, refresh_dashboard
from demografia.sources.csv_export import read_csv_export
from demografia.sources.tables import read_episode_export, read_episode_updates
from tests.edge_rows import edge_export
from tests.oracle import normalised


def test_csv_export_cleans_like_parquet(spark, scratch_dir):
    raw = edge_export(spark)
    text = raw.select([F.col(c).cast("string").alias(c) for c in raw.columns])
    text.coalesce(1).write.option("header", True).csv(f"{scratch_dir}/export")
    from_csv = read_csv_export(spark, f"{scratch_dir}/export").episodes
    assert from_csv.schema == raw.schema
    assert normalised(cleaning.clean_episodes(from_csv).collect()) == normalised(
        cleaning.clean_episodes(raw).collect()
    )


@pytest.fixture(scope="module")
def refreshed(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    summary = {r.table: (r.rows, r.path) for r in refresh_dashboard(spark, source, fit_models=False).collect()}
    return source, summary


def test_refresh_writes_every_dashboard_table(refreshed):
    _, summary = refreshed
    for name in ["clean_episodes", "quarantine_episodes", "current_episodes", "population_by_year",
                 "overview_all_periods", "survival_curve", "forecast_coefficients", "top_households"]:
        assert name in summary and summary[name][0] > 0


def test_refresh_series_uses_current_episodes(spark, refreshed):
    source, summary = refreshed
    clean = cleaning.clean_episodes(read_episode_export(spark, source))
    current = updates.apply_winners(
        clean,
        updates.winning_updates(updates.checked_updates(read_episode_updates(spark, source), clean)),
        cleaning.CLEAN_COLUMNS,
    )
    expected = population.population_by_year(current).collect()
    stored = spark.read.parquet(summary["population_by_year"][1]).collect()
    assert normalised(stored) == normalised(expected)
    assert summary["current_episodes"][0] == current.count()


def test_a_failed_refresh_leaves_the_last_one(spark, refreshed, monkeypatch):
    source, summary = refreshed

    def shown():
        return normalised(dashboard_table(spark, source, "population_by_year").collect())

    before = shown()
    assert before == normalised(spark.read.parquet(summary["population_by_year"][1]).collect())
    export = edge_export(spark).limit(0)
    monkeypatch.setattr(refresh, "read_episode_export", lambda *_: export)
    with pytest.raises(ValueError, match="no accepted episodes"):
        refresh_dashboard(spark, source, fit_models=False)
    assert shown() == before
    monkeypatch.setattr(refresh, "read_episode_export", lambda *_: edge_export(spark))
    again = {r.table: r.rows for r in refresh_dashboard(spark, source, fit_models=False).collect()}
    assert set(again) == set(summary) and shown() != before
