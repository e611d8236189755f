"""The register as it was known at earlier times.

Episodes and updates reach the register late, so published figures of past
years still change. Besides the time in which people live somewhere, each row has
a second one: when the register learned of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demografia.functions.calendar import census_day
from demografia.operators.population import census_years
from demografia.operators.updates import checked_updates


def _quarter(day: Column) -> Column:
    """Number of a calendar quarter, counted from the year 0."""
    return F.year(day) * 4 + F.quarter(day) - 1


def _last_day(quarter: Column) -> Column:
    year, last_month = F.floor(quarter / 4).cast("int"), (quarter % 4 * 3 + 3).cast("int")
    return F.last_day(F.make_date(year, last_month, F.lit(1)))


def known_versions(episodes: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state in which the register has shown an episode.

    ``episodes`` are typed, with ``recorded_at``. Of the updates received so far the
    usual one wins (see ``operators.updates``); each quarter in which the winner
    may change starts a version. Voided episodes have none from then on.

    Columns: perm_id, start_date, end_date, known_from and known_until (quarters;
    null for the version that still holds).
    """
    recorded = episodes.select(
        "episode_id", "perm_id", "start_date", "end_date", _quarter(F.col("recorded_at")).alias("recorded")
    )
    usable = checked_updates(updates, episodes).filter("reject_reason is null")
    ranked = F.struct("round_no", "received_at", "update_id", "change", "new_end_date")
    # An update that came before its episode waits for it.
    known = F.greatest("recorded", _quarter(F.col("received_at")))
    changes = (
        usable.join(recorded.drop("end_date"), "episode_id")
        .groupBy("episode_id", "perm_id", "start_date", known.alias("known_from"))
        .agg(F.max(ranked).alias("best"))
    )
    by_time = Window.partitionBy("episode_id").orderBy("known_from")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed = changes.select(
        "episode_id",
        "perm_id",
        "start_date",
        F.max("best").over(so_far).alias("winner"),
        "known_from",
        F.lead("known_from").over(by_time).alias("known_until"),
    )
    first_change = changes.groupBy("episode_id").agg(F.min("known_from").alias("known_until"))
    as_recorded = recorded.join(first_change, "episode_id", "left").select(
        "perm_id", "start_date", "end_date", F.col("recorded").alias("known_from"), "known_until"
    )
    later = changed.filter("winner.change <> 'void'").select(
        "perm_id",
        "start_date",
        F.when(F.col("winner.change") == "close", F.col("winner.new_end_date")).alias("end_date"),
        "known_from",
        "known_until",
    )
    return as_recorded.filter("known_until is null or known_until > known_from").union(later)


def population_as_known_on(episodes: DataFrame, updates: DataFrame, first: int, last: int) -> DataFrame:
    """Yearly population as the register gave it at the end of each past quarter.

    ``first`` and ``last`` are the quarters to show, as numbered by
    ``known_quarters``. A year has a row once an episode that starts in it was
    recorded and its 1 July is past, also if nobody was resident.

    A person counts once for a year, however many episodes cover its 1 July: the
    quarters in which the register knew of any are united for each person and year.
    What remains are two changes of the count, so nothing is repeated for every
    quarter.

    Columns: known_on (last day of the quarter), year, population.
    """
    years = episodes.groupBy("year").agg(F.min(_quarter(F.col("recorded_at"))).alias("since"))
    years = years.filter("since is not null")
    bounds = years.agg(F.min("year"), F.max("year")).first()
    low, high = (bounds[0], bounds[1]) if bounds[0] is not None else (0, -1)
    stays = known_versions(episodes.filter("perm_id is not null"), updates).select(
        "perm_id",
        F.explode(census_years(F.col("start_date"), F.col("end_date"), low, high)).alias("year"),
        "known_from",
        F.coalesce("known_until", F.lit(last + 1)).alias("known_until"),
    )
    earlier = Window.partitionBy("year", "perm_id").orderBy("known_from", "known_until").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seen = F.coalesce(F.max("known_until").over(earlier), F.lit(0))
    new = stays.select("year", F.greatest("known_from", seen).alias("a"), F.col("known_until").alias("b"))
    changes = (
        new.filter("a < b")
        .select("year", F.inline(F.array(
            F.struct(F.col("a").alias("quarter"), F.lit(1).alias("change")),
            F.struct(F.col("b").alias("quarter"), F.lit(-1).alias("change")),
        )))
        .groupBy("year", "quarter")
        .agg(F.sum("change").alias("change"))
    )
    quarters = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("quarter")
    by_quarter = Window.partitionBy("year").orderBy("quarter")
    return (
        years.select("year", "since", quarters)
        .join(changes, ["year", "quarter"], "left")
        .withColumn("population", F.coalesce(F.sum("change").over(by_quarter), F.lit(0)))
        .withColumn("known_on", _last_day(F.col("quarter")))
        .filter((F.col("quarter") >= F.col("since")) & (F.col("known_on") >= census_day(F.col("year"))))
        .select("known_on", "year", F.col("population").cast("long").alias("population"))
        .orderBy("known_on", "year")
    )


def known_quarters(raw_episodes: DataFrame, updates: DataFrame) -> tuple[int, int] | None:
    """Quarters from the first record to the last record or update; None for an
    empty register."""
    found = raw_episodes.agg(
        F.min(_quarter(F.col("recorded_at"))).alias("first"), F.max(_quarter(F.col("recorded_at"))).alias("last")
    ).first()
    received = updates.agg(F.max(_quarter(F.col("received_at")))).first()[0]
    return None if found["first"] is None else (found["first"], max(found["last"], received or 0))
