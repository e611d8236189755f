"""Loading CSV exports, and people recorded twice. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import numpy as np
import pytest
from demografia.plans import dashboard
from demografia.sources import csv_export
from demografia.sources.csv_export import load_csv_export, read_csv_export
from demografia.sources.tables import EPISODE_EXPORT_SCHEMA

NAMES = EPISODE_EXPORT_SCHEMA.names
ODD = [None, "", " ", " a ", "a,b", 'say "x"', '"', "back\\slash\\", '\\"', "line\nbreak", "cr\rlf\r\nx",
       "日本語", "NA", "NaN", "null", "x" * 40_000, "#", "'", "\t", "\\N", ","]


def written(value):
    return "" if value is None else '"' + str(value).replace('"', '""') + '"'


def csv_file(path, names, rows):
    lines = [",".join(names)] + [",".join(written(row[NAMES.index(n)]) for n in names) for row in rows]
    Path(path).write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")


@pytest.fixture()
def csv_rows():
    captured = dt.datetime(2021, 3, 4, 5, 6, 7, 123456)
    return [(i, t, t, "2000-01-01", t, t, t, "2020-01-01", t, t if i % 2 else None, t, None, captured) for i, t in enumerate(ODD)]


def test_files_with_columns_in_any_order_come_back_unchanged(spark, scratch_dir, csv_rows):
    folder = Path(scratch_dir, "export")
    folder.mkdir()
    csv_file(folder / "a.csv", NAMES, csv_rows[:8])
    csv_file(folder / "b.csv", NAMES[::-1], csv_rows[8:] + csv_rows[:1])
    csv_file(folder / "c.csv", sorted(NAMES), [])
    export = read_csv_export(spark, str(folder))
    assert export.episodes.schema == EPISODE_EXPORT_SCHEMA
    assert sorted(map(tuple, export.episodes.collect()), key=str) == sorted(csv_rows + csv_rows[:1], key=str)
    assert export.misfits.count() == 0


def test_columns_are_looked_up_once_for_each_file(spark, scratch_dir, csv_rows):
    folder = Path(scratch_dir, "export")
    folder.mkdir()
    csv_file(folder / "a.csv", NAMES, csv_rows)
    plan = read_csv_export(spark, str(folder)).episodes._jdf.queryExecution().executedPlan().toString()
    assert "array_position" not in plan and "SortMergeJoin" not in plan


def test_lines_that_do_not_fit_are_set_aside(spark, scratch_dir, csv_rows):
    folder = Path(scratch_dir, "export")
    folder.mkdir()
    csv_file(folder / "a.csv", NAMES, csv_rows[:1])
    with open(folder / "a.csv", "a") as file:
        file.write("1,2,3\n" + "x" + "," * 12 + "\n" + "7" + "," * 20 + "\n")
    (folder / "b.csv").write_text(",".join(["id", *NAMES[1:]]) + "\n5" + "," * 12 + "\n")
    export = read_csv_export(spark, str(folder))
    assert export.episodes.count() == 1
    found = sorted((Path(r.file).name, r.reason, r.line[:5]) for r in export.misfits.collect())
    assert found == [
        ("a.csv", "value", "x,,,,"), ("a.csv", "width", "1,2,3"), ("a.csv", "width", "7,,,,"),
        ("b.csv", "header", "5,,,,"), ("b.csv", "header", "id,pe"),
    ]


def plan_of(table):
    return table._jdf.queryExecution().executedPlan().toString()


def test_headers_are_read_without_the_other_lines(spark, scratch_dir, csv_rows, monkeypatch):
    folder = Path(scratch_dir, "export")
    folder.mkdir()
    csv_file(folder / "a.csv", NAMES, csv_rows)
    kept, stored = [], csv_export.stored
    monkeypatch.setattr(csv_export, "stored", lambda table: kept.append(table) or stored(table))
    read_csv_export(spark, str(folder))
    assert "EqualTo(is_header,true)" in plan_of(kept[1])


@pytest.mark.parametrize("files, misfits", [("abc", ""), ("abc", "b"), ("abc", "ac"), ("", "")])
def test_misfits_of_all_files_are_written(spark, scratch_dir, csv_rows, files, misfits):
    folder = Path(scratch_dir, "export")
    folder.mkdir()
    csv_file(folder / "empty.csv", NAMES, [])
    for name in files:
        csv_file(folder / f"{name}.csv", NAMES, csv_rows)
        if name in misfits:
            with open(folder / f"{name}.csv", "a") as file:
                file.write("1,2,3\nx" + "," * 12 + "\n")  # made up: too few values, and no number
    loaded = load_csv_export(spark, str(folder), f"{scratch_dir}/register")
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(csv_rows * len(files), key=str)
    lines = spark.read.parquet(f"{scratch_dir}/register/misfit_lines.parquet")
    assert lines.columns == ["file", "reason", "line"]
    found = sorted((Path(r.file).stem, r.reason, r.line) for r in lines.collect())
    assert found == [(m, *line) for m in misfits for line in [("value", "x" + "," * 12), ("width", "1,2,3")]]


def test_jobs_run_on_a_loaded_register(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    raw = spark.read.parquet(f"{source}/residency_episodes.parquet")
    texts = raw.selectExpr(*[f"cast({c} as string) {c}" for c in raw.columns])
    texts.repartition(3).write.options(
        header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(f"{scratch_dir}/export")
    loaded = load_csv_export(spark, f"{scratch_dir}/export", f"{scratch_dir}/register")
    assert loaded.count() == raw.count() and loaded.exceptAll(raw).count() == 0
    series = [dashboard.population_by_year_job(spark, f).collect() for f in (source, f"{scratch_dir}/register")]
    assert series[0] == series[1]


def people(rng, n):
    rows = []
    for i in range(n):
        home, dob = f"{i % 9:04}-{i // 4}", dt.date(1950, 1, 1) + dt.timedelta(days=rng.randrange(25_000))
        start = dt.date(2012, 3, 1) + dt.timedelta(days=rng.randrange(3000) * (rng.random() < 0.6))
        end = start + dt.timedelta(days=rng.randrange(2000)) if rng.random() < 0.5 else None
        rows.append((f"P{i:05}", rng.choice("FM"), dob, home, home[:4], start, end))
    return rows


SCHEMA = "perm_id string, sex string, dob date, household string, bairro string, start_date date, end_date date"


def recorded_again(row, name):
    later = dt.timedelta(days=20)
    person, _, dob, home, bairro, start, end = row
    return (name, None, dob, home, bairro, start + later, end and end + later)
