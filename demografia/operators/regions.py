"""Projection of every bairro's population, with people moving between bairros."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demografia.functions.calendar import age_days, age_years, census_day, resident_on
from demografia.operators.projection import BAND, DEFAULT_YEAR, LAST_BAND
from demografia.session import stored

STEPS = 4
GROUP = ["bairro", "sex", "age_lo"]


def counted_people(episodes: DataFrame, year: int, name: str) -> DataFrame:
    """Where each person counts on 1 July of ``year``: by the stay that began last,
    if its sex, age and bairro are known. Columns: perm_id and a struct ``name`` of
    bairro, sex and age_lo."""
    day = census_day(year)
    age = age_years(age_days(F.col("dob"), day))
    band = F.least(F.floor(age / BAND) * BAND, F.lit(LAST_BAND)).cast("int")
    fits = F.col("sex").isin("F", "M") & (age >= 0) & F.col("bairro").isNotNull()
    group = F.when(fits, F.struct("bairro", "sex", band.alias("age_lo")))
    last = F.struct("start_date", "episode_id")
    return (
        episodes.filter(F.col("perm_id").isNotNull() & resident_on(F.col("start_date"), F.col("end_date"), day))
        .groupBy("perm_id")
        .agg(F.max_by(group, last).alias(name))
        .filter(F.col(name).isNotNull())
    )


def _women(people: DataFrame, name: str) -> DataFrame:
    """Women of the bands from 15 to 45 in each bairro."""
    mothers = people.filter((F.col("sex") == "F") & F.col("age_lo").between(15, 45))
    return mothers.groupBy("bairro").agg(F.sum("people").alias(name))


def multiregional_projection(episodes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """People by bairro, sex and age band, 5, 10, 15 and 20 years after ``year``.

    Each group moves on as the one that was in its place five years before ``year``
    did since: a share of it to every bairro, the rest out of the register. Those who
    came from outside in that time come again. Children under five follow the number
    of women aged 15 to 49 in their bairro.

    Only the counts of people by where they lived then and now are taken from the
    register; each step joins them with the small table of groups.

    Columns: year, bairro, sex, age_lo, people; 36 rows for each year and bairro with
    people five years before ``year`` or in it.
    """
    moves = stored(
        counted_people(episodes, year - BAND, "then")
        .join(counted_people(episodes, year, "now"), "perm_id", "full")
        .groupBy("then", "now")
        .agg(F.count("*").alias("n"))
    )
    n = F.sum("n").alias("people")
    earlier = moves.filter("then is not null").groupBy("then").agg(n)
    latest = stored(moves.filter("now is not null").groupBy("now").agg(n).select("now.*", "people"))
    shares = stored(
        moves.filter("then is not null and now is not null")
        .groupBy("then", F.col("now.bairro").alias("to"))
        .agg(F.sum("n").alias("n"))
        .join(earlier, "then")
        .select("then.*", "to", (F.col("n") / F.col("people")).alias("share"))
    )
    arrivals = stored(moves.filter("then is null and now.age_lo > 0").select("now.*", F.col("n").cast("double").alias("people")))
    bairros = moves.select(F.explode(F.array("then.bairro", "now.bairro")).alias("bairro")).dropna().distinct()
    ages = F.explode(F.sequence(F.lit(0), F.lit(LAST_BAND), F.lit(BAND))).alias("age_lo")
    groups = stored(
        bairros.select("bairro", F.explode(F.array(F.lit("F"), F.lit("M"))).alias("sex")).select("bairro", "sex", ages)
    )
    children = stored(
        latest.filter("age_lo = 0")
        .join(_women(latest, "women"), "bairro")
        .select("bairro", "sex", (F.col("people") / F.col("women")).alias("per_woman"))
    )

    def or_zero(value: Column) -> Column:
        return F.coalesce(value, F.lit(0.0))

    people, result = latest, None
    for step in range(1, STEPS + 1):
        older = (
            people.join(shares, GROUP)
            .select(
                F.col("to").alias("bairro"),
                "sex",
                F.least(F.col("age_lo") + BAND, F.lit(LAST_BAND)).alias("age_lo"),
                (F.col("people") * F.col("share")).alias("people"),
            )
            .unionByName(arrivals)
            .groupBy(*GROUP)
            .agg(F.sum("people").alias("people"))
        )
        born = children.join(_women(older, "women"), "bairro").select(
            "bairro", "sex", F.lit(0).alias("age_lo"), (F.col("per_woman") * F.col("women")).alias("people")
        )
        people = stored(
            groups.join(older.unionByName(born), GROUP, "left").select(*GROUP, or_zero(F.col("people")).alias("people"))
        )
        projected = people.select(F.lit(year + BAND * step).alias("year"), *GROUP, "people")
        result = projected if result is None else result.unionByName(projected)
    return result
