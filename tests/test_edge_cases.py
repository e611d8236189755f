"""Boundary and null rules on a hand-built export with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from demografia.operators import cleaning, population
from tests.edge_rows import edge_export


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_episodes(edge_export(spark)).cache()


def test_cleaning_repairs_coordinates_and_ages(clean):
    got = {r.episode_id: (r.bairro, r.latitude, r.longitude, r.age) for r in clean.collect()}
    assert got == {
        1: ("0101", -25.0, 32.0, 40),
        2: ("0101", -25.5, 32.75, 0),
        3: ("0101", -25.5, 33.0, 100),
        4: ("0102", 90.0, 180.0, 25),
        # latitude is filled before clipping (mean of 95 and -25), longitude after
        5: ("0102", 35.0, 106.0, 25),
        6: ("0102", -25.0, 32.0, -1),
        7: ("0103", None, None, None),
        8: (None, None, None, 50),
        9: ("0101", -25.5, 33.0, 20),
        10: ("0101", -25.5, 33.0, 9),
        11: ("0101", -26.0, 32.5, 60),
        12: ("0101", -25.5, 33.0, 40),
    }
    assert {r.year for r in clean.collect()} == {2018, 2019, 2020, 2022}


def test_mid_year_population(clean):
    got = {r.year: r.total_population for r in population.population_by_year(clean).collect()}
    assert got == {2018: 4, 2019: 6, 2020: 4, 2022: 3}


def test_window_population(clean):
    row = population.window_population(clean, 2020, 1).first()
    assert (row.episodes, row.people) == (9, 6)


def test_population_on_census_day_excludes_episodes_ending_that_day(clean):
    # episodes 3 and 10 end on 2020-07-01 and do not count
    assert population.population_on_date(clean, dt.date(2020, 7, 1)).first().population == 4
