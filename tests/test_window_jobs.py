"""The dashboard's window jobs on a small export, with answers worked out by hand."""

from __future__ import annotations

import pytest

from demografia.plans import dashboard
from tests.edge_rows import edge_export

# Made up for the test: a stay that begins on the census date, and a code that
# occurs only in 2022.
EXTRA = [
    (20, "P20", "F", "1990-01-01", "0101-009", None, None, "2020-07-01", "ENT", None, None, 1999),
    (21, "P21", "U", "1990-01-01", "0101-009", None, None, "2022-02-01", "ENT", None, None, 1999),
]


@pytest.fixture()
def export(spark, scratch_dir):
    rows = edge_export(spark, EXTRA)
    rows.union(rows.limit(3)).write.parquet(f"{scratch_dir}/residency_episodes.parquet")
    return scratch_dir


def test_population_counts_stays_that_begin_on_the_census_date(spark, export):
    first = dashboard.demographic_overview_job(spark, export, 2020, 1).first()
    assert tuple(first) == (2020, 1, 5, 1, 5, 3, 2, 7)
    second = dashboard.demographic_overview_job(spark, export, 2020, 2).first()
    assert (second.population, second.immigration) == (5, 4)
    metrics = {r.metric: r.value for r in dashboard.key_metrics_job(spark, export, 2020, 1).collect()}
    assert metrics["Total Population"] == 5


def test_every_sex_has_a_row_also_in_an_empty_window(spark, export):
    found = {r.sex: (r["count"], r.share) for r in dashboard.sex_distribution_job(spark, export, 2020, 1).collect()}
    assert found == {"F": (6, 6 / 9), "M": (3, 3 / 9), "U": (0, 0.0)}
    empty = dashboard.sex_distribution_job(spark, export, 2001, 1).collect()
    assert {tuple(r) for r in empty} == {("F", 0, 0.0), ("M", 0, 0.0), ("U", 0, 0.0)}
