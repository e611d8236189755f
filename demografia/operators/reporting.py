"""Changes in how many episodes are reported from each bairro."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Differences between sums of scores below this are rounding.
EQUAL = 1e-9


def level_periods(counts: np.ndarray) -> list[int]:
    """First months of the periods into which a series of counts divides best.

    A period with a total T in m months scores T ln(T/m), the likelihood of a steady
    flow up to a constant; every period after the first costs 2 ln(n). Of equally good
    divisions the one with fewest periods, then with the earliest breaks, is taken.
    The best division from each month to the end is found from the last month back.
    """
    n = len(counts)
    total = np.concatenate([[0], np.cumsum(counts)])
    penalty = 2 * np.log(n)
    best, periods, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        inside = (total[ends] - total[start]).astype(float)
        scores = inside * np.log(np.maximum(inside, 1) / (ends - start))
        scores += best[ends] - penalty * (ends < n)
        good = np.flatnonzero(scores >= scores.max() - EQUAL)
        chosen = good[np.argmin(periods[ends[good]])]
        best[start], following[start] = scores[chosen], ends[chosen]
        periods[start] = periods[ends[chosen]] + 1
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def reporting_breaks(episodes: DataFrame) -> DataFrame:
    """Months in which the number of episodes recorded from a bairro changed level.

    Tells faults in field work from chance: a bairro with steady counts has no
    break. Episodes are counted by the month of ``recorded_at`` first, so a group
    holds one row a month, however many episodes the bairro has.

    Columns: bairro, break_month (first month of the new period), mean_before and
    mean_after (episodes a month in the period that ends and in the one that begins).
    """

    def breaks(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(rows["month"].max() - rows["month"].min() + 1, dtype=np.int64)
        counts[rows["month"] - rows["month"].min()] = rows["episodes"]
        starts = level_periods(counts)
        means = [part.mean() for part in np.split(counts, starts[1:])]
        return pd.DataFrame(
            {
                "bairro": rows["bairro"].iloc[0],
                "month": np.array(starts[1:], dtype=np.int64) + rows["month"].min(),
                "mean_before": means[:-1],
                "mean_after": means[1:],
            }
        )

    month = F.year("recorded_at") * 12 + F.month("recorded_at") - 1
    monthly = (
        episodes.filter("bairro is not null and recorded_at is not null")
        .groupBy("bairro", month.cast("long").alias("month"))
        .agg(F.count("*").alias("episodes"))
    )
    found = monthly.groupBy("bairro").applyInPandas(
        breaks, "bairro string, month long, mean_before double, mean_after double"
    )
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return found.select("bairro", first_day.alias("break_month"), "mean_before", "mean_after")
