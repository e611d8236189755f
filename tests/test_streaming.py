"""Streaming jobs give the batch answer whatever the batching, arrival
order, re-deliveries, stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from demografia.operators import cleaning, population, updates
from demografia.sources.tables import read_episode_export, read_episode_updates
from demografia.streaming import episodes as episode_streams
from demografia.streaming import monitoring
from demografia.streaming import updates as update_streams
from tests.oracle import normalised


def _split_into_files(df, folder: str, parts: int, order_col: str) -> list[str]:
    """Write ``df`` as ``parts`` parquet files, one per slice of
    ``order_col``, to be fed to a stream one file at a time."""
    staged = f"{folder}/staged"
    df.withColumn("__part", F.abs(F.hash(order_col)) % parts).write.partitionBy("__part").parquet(staged)
    files = []
    for p in range(parts):
        sub = f"{staged}/__part={p}"
        if os.path.isdir(sub):
            files += [f"{sub}/{f}" for f in sorted(os.listdir(sub)) if f.endswith(".parquet")]
    return files


def _land(files: list[str], inbox: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, f"{inbox}/{len(os.listdir(inbox)):04d}-{i}.parquet")


def test_parse_stream_survives_restarts_and_copies(spark, data_dir, scratch_dir):
    raw = read_episode_export(spark, f"{data_dir}/sf0.001")
    # re-deliver some rows in a later file
    copies = raw.filter(F.col("episode_id") % 7 == 0)
    files = _split_into_files(raw, scratch_dir, 4, "episode_id")
    copy_files = _split_into_files(copies, f"{scratch_dir}/copies", 1, "episode_id")
    inbox, typed, quarantine, cp = (f"{scratch_dir}/{n}" for n in ("inbox", "typed", "quarantine", "cp"))

    _land(files[:2], inbox)
    episode_streams.parse_episodes_stream(spark, inbox, typed, quarantine, cp, max_files_per_trigger=1).awaitTermination()
    _land(files[2:] + copy_files, inbox)
    episode_streams.parse_episodes_stream(spark, inbox, typed, quarantine, cp, max_files_per_trigger=1).awaitTermination()
    # a restart with nothing new changes nothing
    episode_streams.parse_episodes_stream(spark, inbox, typed, quarantine, cp).awaitTermination()

    got = episode_streams.read_parsed_episodes(spark, typed)
    expected = cleaning.typed_episodes(raw).select(*episode_streams.PARSED_COLUMNS)
    assert normalised(got.collect()) == normalised(expected.collect())
    rejected = spark.read.parquet(quarantine).select("episode_id").distinct().count()
    assert rejected == cleaning.quarantine_episodes(raw).count()


def test_population_stream_revises_late_years(spark, data_dir, scratch_dir):
    raw = read_episode_export(spark, f"{data_dir}/sf0.001")
    # deliver in capture order: rows recorded late arrive in later files
    files = _split_into_files(raw.withColumn("__late", F.year("recorded_at")), scratch_dir, 3, "__late")
    inbox = f"{scratch_dir}/inbox"
    for f in files:
        _land([f], inbox)
        episode_streams.population_series_stream(
            spark, inbox, f"{scratch_dir}/population", f"{scratch_dir}/cp"
        ).awaitTermination()
    series = episode_streams.read_population_series(spark, f"{scratch_dir}/population")
    got = sorted(tuple(r) for r in series.collect())
    clean = cleaning.typed_episodes(raw)
    expected = sorted(tuple(r) for r in population.population_by_year(clean).collect())
    assert got == expected


def test_population_series_grows_by_batches_and_survives_replays(spark, scratch_dir):
    def add(batch_id, *rows):
        schema = "perm_id string, start_date string, end_date string"
        episodes = spark.createDataFrame(rows, schema).select(
            "perm_id",
            F.to_date("start_date").alias("start_date"),
            F.to_date("end_date").alias("end_date"),
            F.year(F.to_date("start_date")).alias("year"),
        )
        episode_streams.add_to_series(spark, scratch_dir, episodes, batch_id)
        series = episode_streams.read_population_series(spark, scratch_dir)
        return dict(series.collect())

    # a stays; b is there on 1 July 2015 only; nobody starts in 2016.
    first = [("a", "2015-02-01", None), ("b", "2015-03-01", "2016-01-01"), (None, "2015-01-01", None)]
    assert add(0, *first) == {2015: 2}
    assert add(0, *first) == {2015: 2}
    # 2017 joins the axis: a still lives there, c comes too late in the year.
    second = [("c", "2017-08-01", None), ("a", "2015-05-01", "2015-12-01")]
    assert add(1, *second) == {2015: 2, 2017: 1}
    assert add(1, *second) == {2015: 2, 2017: 1}
    # A late row of 2016 opens a year in the middle and revises 2017.
    assert add(2, ("d", "2016-06-01", None)) == {2015: 2, 2016: 2, 2017: 2}
    assert add(3) == {2015: 2, 2016: 2, 2017: 2}


def test_update_stream_is_order_independent(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    base = cleaning.typed_episodes(read_episode_export(spark, source)).select(
        *[c for c in updates.CURRENT_COLUMNS if c != "last_update_id"]
    ).cache()
    ups = read_episode_updates(spark, source)
    # newest arrivals first, and every update delivered twice
    files = _split_into_files(ups.unionByName(ups), scratch_dir, 5, "update_id")[::-1]
    inbox = f"{scratch_dir}/inbox"
    for chunk in (files[:2], files[2:]):
        _land(chunk, inbox)
        for q in update_streams.apply_updates_stream(
            spark, inbox, base, f"{scratch_dir}/winners", f"{scratch_dir}/rejects", f"{scratch_dir}/cp",
            max_files_per_trigger=1,
        ):
            q.awaitTermination()
    got = update_streams.current_episodes(spark, base, f"{scratch_dir}/winners")
    expected = updates.apply_episode_updates(base, ups)
    assert normalised(got.collect()) == normalised(expected.collect())
    rejected = spark.read.parquet(f"{scratch_dir}/rejects")
    assert rejected.count() == rejected.select("update_id").distinct().count()


def test_monitors_match_batch(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    raw = read_episode_export(spark, source)
    files = _split_into_files(raw.unionByName(raw.limit(50)), scratch_dir, 3, "episode_id")
    _land(files, f"{scratch_dir}/inbox")
    monitoring.capture_delay_stream(
        spark, f"{scratch_dir}/inbox", f"{scratch_dir}/out", f"{scratch_dir}/cp", max_files_per_trigger=1
    ).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    expected = sorted(tuple(r) for r in monitoring.capture_delay_counts(raw.dropDuplicates(["episode_id"])).collect())
    assert got == expected
    assert all(r[1] + r[2] + r[3] == r[4] for r in got)


def test_updates_may_arrive_before_their_episodes(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    base = cleaning.typed_episodes(read_episode_export(spark, source)).select(
        *[c for c in updates.CURRENT_COLUMNS if c != "last_update_id"]
    )
    ups = read_episode_updates(spark, source)
    files = _split_into_files(ups, scratch_dir, 4, "update_id")
    inbox = f"{scratch_dir}/inbox"
    for register, chunk in ((base.filter("episode_id % 2 = 0"), files[:3]), (base, files[3:])):
        _land(chunk, inbox)
        folder = f"{scratch_dir}/winners"
        for q in [
            *update_streams.apply_updates_stream(
                spark, inbox, register, folder, f"{scratch_dir}/rejects", f"{scratch_dir}/cp"
            ),
            *monitoring.update_counts_stream(
                spark, inbox, register, f"{scratch_dir}/counts", f"{scratch_dir}/cp_counts"
            ),
        ]:
            q.awaitTermination()
    got = update_streams.current_episodes(spark, base, folder)
    assert normalised(got.collect()) == normalised(updates.apply_episode_updates(base, ups).collect())
    counts = monitoring.read_update_counts(spark, f"{scratch_dir}/counts", base).collect()
    distinct = ups.dropDuplicates(["update_id"])
    assert sum(r.updates for r in counts) == distinct.count()
    unknown = distinct.join(base, "episode_id", "left_anti").count()
    assert sum(r.unknown_episode for r in counts) == unknown


def test_a_year_that_joins_later_counts_people_of_all_batches_once(spark, scratch_dir):
    schema = "perm_id string, start_date date, end_date date, year int"

    def arrive(batch_id, *stays):
        rows = [(p, dt.date(y, 2, 1), end and dt.date(end, 8, 1), y) for p, y, end in stays]
        episode_streams.add_to_series(spark, scratch_dir, spark.createDataFrame(rows, schema), batch_id)
        return [tuple(r) for r in episode_streams.read_population_series(spark, scratch_dir).orderBy("year").collect()]

    assert arrive(0, ("a", 2010, None), ("a", 2010, 2013), ("b", 2012, 2012)) == [(2010, 1), (2012, 2)]
    assert arrive(1, ("a", 2011, None), ("b", 2011, 2012), ("c", 2010, 2011)) == [(2010, 2), (2011, 3), (2012, 2)]
