"""Quarantine reasons, strict parsing and export profiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from demografia.functions.parsing import parse_iso_date, parse_number
from demografia.operators import cleaning
from tests.edge_rows import edge_export


def _row(eid, start, end, dob="1990-01-01", lat="1.5", lon="2.5"):
    # made-up export rows with deliberately broken fields
    return (eid, "X", "F", dob, "0301-001", lat, lon, start, "ENT", end, "EXT", 2020)


BROKEN = [
    _row(201, None, None),
    _row(202, "   ", None),
    _row(203, "2015-02-30", None),
    _row(204, " 2015-01-01", None),
    _row(205, "15/03/2016", None),
    _row(206, "2016-01-01", "pending"),
    _row(207, "2016-01-01", "2015-12-31"),
    _row(208, "2016-01-01", ""),
]


def test_quarantine_reasons_and_coverage(spark):
    raw = edge_export(spark, BROKEN)
    # a re-delivered copy of a broken row counts once
    raw = raw.unionByName(raw.filter(F.col("episode_id") == 207))
    got = {r.episode_id: r.reason for r in cleaning.quarantine_episodes(raw).collect()}
    assert got == {
        201: "start_missing",
        202: "start_missing",
        203: "start_invalid",
        204: "start_invalid",
        205: "start_invalid",
        206: "end_invalid",
        207: "end_before_start",
        208: "end_invalid",
    }
    kept = {r.episode_id for r in cleaning.clean_episodes(raw).collect()}
    assert kept.isdisjoint(got) and len(kept) + len(got) == 12 + len(BROKEN)


def test_strict_parsers(spark):
    values = ["2015-01-01", "2015-2-3", "1987-02-30", "not-a-date", " 2015-01-01", "2015-01-01\n", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(parse_iso_date("v").alias("d")).collect()]
    assert [d is not None for d in got] == [True, False, False, False, False, False, False]
    numbers = ["-17.8", "36", "+1.5", ".5", "1e3", "NaN", "-17,8", "-", "?", "abc", " 1.0", "inf", None]
    df = spark.createDataFrame([(v,) for v in numbers], "v string")
    got = [r.x for r in df.select(parse_number("v").alias("x")).collect()]
    assert got == [-17.8, 36.0, 1.5, 0.5, 1000.0, None, None, None, None, None, None, None, None]
