"""Areas with more deaths than the time people lived there explains."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demografia.operators.survival import DEFAULT_CUTOFF
from demografia.session import stored

# Sides of the squares in millionths of a degree; each is made of whole smaller ones.
SIDES = (10_000, 20_000, 40_000, 80_000)

# Random distributions of the deaths; a probability is then within 0.02 of its true
# value in all but one of a hundred cases.
DRAWS = 5000
DRAWS_A_TASK = 250


def excess(deaths: np.ndarray, expected: np.ndarray, total: int) -> np.ndarray:
    """How much more likely the deaths are with a higher risk inside than outside
    (log likelihood ratio); 0 where there are no more than expected."""
    with np.errstate(divide="ignore", invalid="ignore"):
        inside = np.where(deaths > 0, deaths * np.log(deaths / expected), 0.0)
        outside = np.where(deaths < total, (total - deaths) * np.log((total - deaths) / (total - expected)), 0.0)
    return np.where(deaths > expected, inside + outside, 0.0)


def largest_excesses(cells: pd.DataFrame, total: int, draws: Iterator[int]) -> list[float]:
    """The largest excess of any square, for deaths dealt out in proportion to days."""
    share = cells["days"].to_numpy(float) / cells["days"].sum()
    squares = []
    for side in SIDES:
        places = cells[["south", "west"]].to_numpy(np.int64) // side
        number = np.unique(places, axis=0, return_inverse=True)[1].ravel()
        squares.append((number, total * np.bincount(number, share)))
    found = []
    for draw in draws:
        deaths = np.random.default_rng([draw, 42]).multinomial(total, share)
        found.append(max(excess(np.bincount(i, deaths), e, total).max() for i, e in squares))
    return found


def death_hotspots(episodes: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Compare the deaths of every inhabited square with those expected from the days
    that people lived in it.

    ``episodes`` are cleaned ones; those without coordinates are left out. ``p_value``
    is the probability that chance alone gives any square, of any size, so large an
    excess (Kulldorff's scan statistic). The random distributions are drawn by many
    tasks. Each needs the smallest squares, about one square kilometre each: their
    number is bounded by the area, however many people live there.

    Columns: side, south, west (in millionths of a degree), days, deaths, expected,
    excess, p_value.
    """
    end, stop = F.col("end_date"), F.lit(cutoff)
    days = F.greatest(F.datediff(F.least(F.coalesce(end, stop), stop), "start_date"), F.lit(0))
    dead = (F.col("end_type") == "DTH") & (end <= stop)

    def edge(column: str, side: int):
        return (F.floor(F.round(F.col(column) * 1_000_000) / side) * side).cast("int")

    cells = stored(
        episodes.filter("latitude is not null and longitude is not null")
        .groupBy(edge("latitude", SIDES[0]).alias("south"), edge("longitude", SIDES[0]).alias("west"))
        .agg(F.sum(days).alias("days"), F.count_if(dead).alias("deaths"))
    )
    all_days, total = cells.agg(F.sum("days"), F.sum("deaths")).first()
    places = [
        F.struct(
            F.lit(side).alias("side"),
            *[(F.floor(F.col(c) / side) * side).cast("int").alias(c) for c in ("south", "west")],
        )
        for side in SIDES
    ]
    squares = (
        cells.select(F.explode(F.array(*places)).alias("place"), "days", "deaths")
        .groupBy("place")
        .agg(F.sum("days").alias("days"), F.sum("deaths").alias("deaths"))
        .filter("days > 0")
        .select("place.*", "days", "deaths", (F.col("days") * F.lit(total) / F.lit(all_days)).alias("expected"))
    )
    chance = np.zeros(0)
    if total and all_days:
        inhabited = cells.filter("days > 0").orderBy("south", "west").toPandas()

        def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"excess": largest_excesses(inhabited, total, batch["id"].tolist())})

        draws = episodes.sparkSession.range(0, DRAWS, 1, DRAWS // DRAWS_A_TASK).mapInPandas(draw, "excess double")
        chance = np.sort(draws.toPandas()["excess"].to_numpy())

    @F.pandas_udf("excess double, p_value double")
    def judged(deaths: pd.Series, expected: pd.Series) -> pd.DataFrame:
        own = excess(deaths.to_numpy(float), expected.to_numpy(float), total)
        reached = len(chance) - np.searchsorted(chance, own - 1e-9)
        p = reached / len(chance) if len(chance) else np.ones(len(own))
        return pd.DataFrame({"excess": own, "p_value": np.where(own > 0, p, 1.0)})

    return squares.withColumn("judged", judged("deaths", "expected")).select(
        "side", "south", "west", "days", "deaths", "expected", "judged.*"
    )
