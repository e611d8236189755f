"""Answers worked out by hand for the twelve edge episodes and for a few
updates and predictions, all made up."""

from __future__ import annotations

import datetime as dt

import pytest

from demografia.models import evaluation
from demografia.operators import (
    cleaning,
    population,
    updates,
)
from demografia.sources.tables import EPISODE_UPDATE_SCHEMA
from tests.edge_rows import edge_export

D = dt.date


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_episodes(edge_export(spark))


def test_updates_take_effect_by_round_then_arrival(spark, clean):
    early, late = dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 1)

    def update(number, episode, round_no, change, end=None, end_type=None, received=early):
        return (number, episode, round_no, D(2023, 1, 1), change, end, end_type, received)

    rows = [
        # a later round beats a later arrival
        update(1, 1, 1, "close", "2021-01-01", "EXT", late),
        update(2, 1, 2, "close", "2022-02-02", "dth"),
        # a close that cannot be read, or lies before the start, gives way to the next
        update(3, 2, 3, "close", "2022-13-01", "EXT"),
        update(4, 2, 2, "close", "2019-01-01", "EXT"),
        update(5, 2, 1, "close", "2021-05-05", "EXT"),
        update(6, 3, 1, "reopen"),
        update(7, 4, 1, "\tvoid "),
        update(7, 4, 1, "\tvoid "),
        # in one round the later arrival wins
        update(8, 5, 1, "void"),
        update(9, 5, 1, "close", "2021-01-01", "EXT", late),
        update(10, 999, 1, "void"),
    ]
    checked = updates.checked_updates(spark.createDataFrame(rows, EPISODE_UPDATE_SCHEMA), clean)
    current = updates.apply_winners(clean, updates.winning_updates(checked)).collect()
    found = {r.episode_id: (r.end_date, r.end_type, r.last_update_id) for r in current}
    assert found[1] == (D(2022, 2, 2), "DTH", 2)
    assert found[2] == (D(2021, 5, 5), "EXT", 5)
    assert found[3] == (None, None, 6)
    assert found[5] == (D(2021, 1, 1), "EXT", 9)
    assert found[6] == (D(2020, 7, 2), "DTH", None)
    assert set(found) == {1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12}
    rejected = {r.update_id: r.reject_reason for r in checked.collect() if r.reject_reason}
    assert rejected == {3: "close_date_invalid", 4: "close_before_start", 10: "unknown_episode"}


def test_confusion_matrix(spark):
    pairs = [(0, 0)] * 4 + [(0, 1)] * 2 + [(1, 1)] * 3
    counts = evaluation.confusion_counts(spark.createDataFrame(pairs, "label int, prediction int"))
    assert {tuple(r) for r in evaluation.confusion_matrix(counts).collect()} == {
        (0, 0, 4), (0, 1, 2), (1, 0, 0), (1, 1, 3),
    }


def test_population_of_bairros(clean):
    assert {tuple(r) for r in population.bairro_population_by_year(clean).collect()} == {
        ("0101", 2018, 3), ("0101", 2019, 3), ("0101", 2020, 2), ("0101", 2022, 2),
        ("0102", 2019, 1), ("0102", 2020, 1), ("0102", 2022, 1),
        ("0103", 2019, 1),
    }
