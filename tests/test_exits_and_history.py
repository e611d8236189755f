"""Exits, household spells, past states of the register and reporting breaks,
against answers worked out by hand or by brute force. All episodes are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from demografia.operators import history, reporting
from demografia.operators.cleaning import typed_episodes
from demografia.plans import register
from demografia.sources.tables import EPISODE_EXPORT_SCHEMA, EPISODE_UPDATE_SCHEMA

D = dt.date


@pytest.fixture()
def late_register(spark, scratch_dir):
    """Episodes and updates that arrive in any order over three years."""
    rng = random.Random(8)
    first = dt.datetime(2019, 2, 1)

    def arrival():
        return first + dt.timedelta(days=rng.randrange(1000), seconds=rng.randrange(86400))

    episodes, updates = [], []
    for i in range(120):
        start = D(2018, 1, 1) + dt.timedelta(days=rng.randrange(1200))
        end = (start + dt.timedelta(days=rng.randrange(900))).isoformat() if rng.random() < 0.5 else None
        person = None if i % 17 == 0 else f"P{rng.randrange(40)}"
        text = "bad" if i % 23 == 0 else start.isoformat()
        episodes.append((i, person, None, None, "0101-1", None, None, text, "ENT", end, "EXT", 0, arrival()))
    for i in range(200):
        change = rng.choice(["close", "close ", "reopen", "void"])
        end = (D(2018, 6, 1) + dt.timedelta(days=rng.randrange(1500))).isoformat() if "close" in change else None
        updates.append((i, rng.randrange(130), rng.randrange(5), D(2020, 1, 1), change, end, "EXT", arrival()))
    for name, rows, schema in (
        ("residency_episodes", episodes + episodes[:9], EPISODE_EXPORT_SCHEMA),
        ("episode_updates", updates + updates[:9], EPISODE_UPDATE_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir, episodes, updates


def replayed(episodes, updates, day):
    """Population by year from only what had arrived by the end of ``day``."""
    known, years = {}, set()
    for i, person, *_, start, _, end, _, _, recorded in episodes:
        if recorded.date() > day or start == "bad":
            continue
        start, end = D.fromisoformat(start), D.fromisoformat(end) if end else None
        years.add(start.year)
        ranked = sorted((u for u in updates if u[1] == i and u[7].date() <= day), key=lambda u: (u[2], u[7], u[0]))
        usable = [u for u in ranked if "close" not in u[4] or D.fromisoformat(u[5]) >= start]
        change = usable[-1][4].strip() if usable else None
        if change != "void":
            end = D.fromisoformat(usable[-1][5]) if change == "close" else None if change == "reopen" else end
            known[i] = (person, start, end)
    found = {}
    for year in years:
        census = D(year, 7, 1)
        if census <= day:
            found[year] = len({p for p, s, e in known.values() if p and s <= census and (e is None or e > census)})
    return found


def test_population_as_it_was_known(spark, late_register):
    folder, episodes, updates = late_register
    found = {}
    for r in register.population_as_known_on_job(spark, folder).collect():
        found.setdefault(r.known_on, {})[r.year] = r.population
    arrivals = [e[-1].date() for e in episodes] + [u[-1].date() for u in updates]
    ends = [D(y, m, 31 if m in (3, 12) else 30) for y in range(2018, 2023) for m in (3, 6, 9, 12)]
    days = [d for d in ends if d >= min(e[-1].date() for e in episodes)]
    days = days[: next(i for i, d in enumerate(days) if d >= max(arrivals)) + 1]
    assert found == {day: known for day in days if (known := replayed(episodes, updates, day))}
    current = register.apply_episode_updates_job(spark, folder)
    for year, population in found[days[-1]].items():
        census = f"date'{year}-07-01'"
        people = current.filter(f"start_date <= {census} and (end_date is null or end_date > {census})")
        assert people.select("perm_id").dropna().distinct().count() == population


def divided(counts):
    """The best of all divisions, tried one by one."""
    n, options = len(counts), []
    for k in range(n):
        for breaks in itertools.combinations(range(1, n), k):
            edges = [0, *breaks, n]
            parts = [counts[a:b] for a, b in zip(edges, edges[1:])]
            score = sum(sum(p) * math.log(sum(p) / len(p)) for p in parts if sum(p))
            options.append((-round(score - 2 * math.log(n) * k, 9), k, breaks))
    return list(min(options)[2])


def test_breaks_are_the_best_division():
    rng = random.Random(3)
    for _ in range(60):
        level = rng.randrange(12)
        counts = [rng.randrange(level + 1) if rng.random() < 0.5 else level for _ in range(rng.randrange(1, 11))]
        assert reporting.level_periods(np.array(counts))[1:] == divided(counts)


def test_a_planted_break_is_found(spark):
    rows = []
    for month in range(48):
        day = dt.datetime(2015 + month // 12, month % 12 + 1, 15)
        rows += [("0101", day)] * (20 + month % 3 if month < 30 else 5) + [("0102", day)] * 10
    found = reporting.reporting_breaks(spark.createDataFrame(rows, "bairro string, recorded_at timestamp_ntz"))
    assert [tuple(r) for r in found.collect()] == [("0101", D(2017, 7, 1), 21.0, 5.0)]


def test_typed_rows_keep_the_time_of_recording(spark, late_register):
    folder, episodes, _ = late_register
    typed = typed_episodes(spark.read.schema(EPISODE_EXPORT_SCHEMA).parquet(f"{folder}/residency_episodes.parquet"))
    assert {r.episode_id: r.recorded_at for r in typed.collect()} == {e[0]: e[-1] for e in episodes if e[7] != "bad"}
