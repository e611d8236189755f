"""Every query with a DuckDB statement returns the same rows, on a small
export and on the odd export (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from demografia.operators import (
    cleaning,
    population,
    updates,
)
from demografia.plans import dashboard
from tests.oracle import duckdb_connection

# Regression outputs are compared to 4 places, everything else to 6.
FOUR_PLACES = {"forecast_coefficients", "population_forecast", "bairro_forecast_recursive",
               "forecast_actual_vs_predicted", "forecast_metrics"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_counts_are_close_to_exact(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    con = duckdb_connection(source)
    exact = dict(con.sql(population.POPULATION_BY_YEAR_SQL).fetchall())
    approx = dict((r.year, r.total_population) for r in dashboard.approx_population_by_year_job(spark, source).collect())
    assert approx.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.05 * n
    people = {r[0]: (r[1], r[2]) for r in con.sql(population.APPROX_PEOPLE_PER_BAIRRO_EXACT_SQL).fetchall()}
    for r in dashboard.approx_people_per_bairro_job(spark, source).collect():
        episodes, n = people[r.bairro]
        assert r.episodes == episodes and abs(r.people - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_quartiles_are_within_one_percent_of_rank(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    ages = {}
    for bairro, age in duckdb_connection(source).sql(
        cleaning.over_clean_episodes("SELECT bairro, age FROM clean_episodes WHERE bairro IS NOT NULL AND age IS NOT NULL")
    ).fetchall():
        ages.setdefault(bairro, []).append(age)
    for r in dashboard.approx_age_quantiles_job(spark, source).collect():
        values = sorted(ages[r.bairro])
        n = len(values)
        assert r.n == n and r.q25 <= r.q50 <= r.q75
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
