"""Regional projection, death hotspots and overdue visits against plain versions.
All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from demografia.operators import hotspots, regions
from demografia.sources.tables import EPISODE_UPDATE_SCHEMA
from demografia.streaming import visits

D = dt.date
STAYS = "episode_id long, perm_id string, sex string, dob date, bairro string, start_date date, end_date date"


def projected(stays, year=2023):
    """The rules applied person by person, with dictionaries."""

    def counted(y):
        day, last = D(y, 7, 1), {}
        for i, p, sex, dob, bairro, start, end in stays:
            if p and start <= day and (end is None or end > day) and (p not in last or (start, i) > last[p][0]):
                age = (day - dob).days // 365 if dob else -1
                fits = sex in ("F", "M") and age >= 0 and bairro
                last[p] = ((start, i), (bairro, sex, min(age // 5 * 5, 85)) if fits else None)
        return {p: group for p, (_, group) in last.items() if group}

    then, now = counted(year - 5), counted(year)
    size, people = Counter(then.values()), Counter(now.values())
    moved = Counter((group, now[p][0]) for p, group in then.items() if p in now)
    came = Counter(group for p, group in now.items() if p not in then)
    bairros, bands = {g[0] for g in [*size, *people]}, range(0, 90, 5)
    latest, found = people, {}

    def women(groups, b):
        return sum(groups.get((b, "F", a), 0) for a in range(15, 50, 5))

    for step in range(1, 5):
        new = {}
        for b in bairros:
            for sex in "FM":
                for a in bands[1:]:
                    sources = [a - 5, 85] if a == 85 else [a - 5]
                    new[b, sex, a] = came[b, sex, a] + sum(
                        people.get(g, 0) * moved[g, b] / size[g]
                        for i in bairros for g in ((i, sex, x) for x in sources) if size[g]
                    )
        for b in bairros:
            for sex in "FM":
                mothers = women(latest, b)
                new[b, sex, 0] = women(new, b) * latest[b, sex, 0] / mothers if mothers else 0
        people = new
        found |= {(year + 5 * step, *group): n for group, n in new.items()}
    return found


def test_projection_equals_the_rules(spark):
    rng = random.Random(4)
    stays = []
    for i in range(700):
        dob = None if i % 40 == 0 else D(1930, 1, 1) + dt.timedelta(days=rng.randrange(33_500))
        start = D(2010, 1, 1) + dt.timedelta(days=rng.randrange(4800))
        end = start + dt.timedelta(days=rng.randrange(4000)) if rng.random() < 0.6 else None
        person = None if i % 50 == 0 else f"P{rng.randrange(450)}"
        stays.append((i, person, rng.choice(["F", "M", "F", "M", "U"]), dob, rng.choice(["01", "02", "03", None]), start, end))
    found = regions.multiregional_projection(spark.createDataFrame(stays, STAYS)).collect()
    expected = projected(stays)
    assert len(found) == len(expected) == 4 * 36 * 3
    assert {(r.year, r.bairro, r.sex, r.age_lo): pytest.approx(r.people) for r in found} == expected
    assert regions.multiregional_projection(spark.createDataFrame([], STAYS)).count() == 0


def register_with_deaths(rng, hot):
    rows = []
    for i in range(4000):
        lat, lon = -25.1 + rng.randrange(100_000) / 1e6, 32.1 + rng.randrange(100_000) / 1e6
        inside = -25.06 <= lat < -25.05 and 32.13 <= lon < 32.14
        dead = rng.random() < (0.5 if hot and inside else 0.03)
        rows.append((lat, lon, D(2020, 1, 1), D(2021, 1, 1), "DTH" if dead else "EXT"))
    rows += [(None, 32.0, D(2020, 1, 1), D(2021, 1, 1), "DTH"), (-25.06, 32.13, D(2024, 1, 5), D(2024, 2, 1), "DTH")]
    return rows


def test_a_planted_hotspot_is_found_and_chance_is_not(spark):
    schema = "latitude double, longitude double, start_date date, end_date date, end_type string"
    rows = register_with_deaths(random.Random(5), True)
    found = hotspots.death_hotspots(spark.createDataFrame(rows, schema)).collect()
    top = max(found, key=lambda r: r.excess)
    assert (top.side, top.south, top.west) == (10_000, -25_060_000, 32_130_000) and top.p_value < 0.01
    deaths = sum(r[4] == "DTH" for r in rows[:-2])
    for side in hotspots.SIDES:
        own = [r for r in found if r.side == side]
        assert sum(r.deaths for r in own) == deaths and sum(r.expected for r in own) == pytest.approx(deaths)
    even = hotspots.death_hotspots(spark.createDataFrame(register_with_deaths(random.Random(6), False), schema))
    assert min(r.p_value for r in even.collect()) > 0.05
    assert hotspots.death_hotspots(spark.createDataFrame([], schema)).count() == 0


def test_a_late_report_withdraws_an_alert(spark, scratch_dir):
    def report(number, episode, day, change="reopen"):
        return (number, episode, 1, day, change, None, None, dt.datetime(2023, 1, 1))

    def alerts(*reports):
        spark.createDataFrame(list(reports), EPISODE_UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        args = (f"{scratch_dir}/in", f"{scratch_dir}/visits", f"{scratch_dir}/checkpoint")
        visits.visits_stream(spark, *args, max_files_per_trigger=1).awaitTermination()
        return {tuple(r) for r in visits.overdue_visits(spark, args[1]).collect()}

    first = report(1, 7, D(2020, 1, 1))
    assert alerts(first, first) == set()
    missing = (7, D(2020, 1, 1), D(2021, 2, 4), None)
    assert alerts(report(2, 8, D(2021, 2, 5), "close ")) == {missing}
    gap = (7, D(2020, 1, 1), D(2021, 2, 4), D(2021, 6, 1))
    assert alerts(report(3, 7, D(2021, 6, 1))) == {gap}
    assert alerts(report(4, 7, D(2020, 9, 1)), report(5, 8, D(2022, 6, 1), "void")) == set()
