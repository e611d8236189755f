"""Risk that a resident leaves the household within a year, by moving."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demografia.functions.calendar import resident_on
from demografia.operators.survival import DEFAULT_CUTOFF
from demografia.session import stored

HORIZON = dt.timedelta(days=365)

# Ages and lengths of stay, in years, at which the risk may change.
AGE_STEPS = [5, 15, 20, 25, 35, 50, 65]
STAY_STEPS = [1, 2, 5, 10]


def traits(day: dt.date) -> list[Column]:
    """What is known of a resident on ``day``, as numbers 0 and 1.

    Nothing here depends on how or when the episode ends. A missing or
    unexpected value sets no flag but the one that says so.
    """
    age = F.datediff(F.lit(day), "dob") / 365
    stay = F.datediff(F.lit(day), "start_date") / 365
    flags = [
        F.col("dob").isNull(),
        *[age >= years for years in AGE_STEPS],
        *[stay >= years for years in STAY_STEPS],
        F.col("sex") == "M",
        ~F.coalesce(F.col("sex").isin("F", "M"), F.lit(False)),
        F.col("start_type") == "ENT",
        F.col("start_type") == "BIR",
    ]
    return [F.coalesce(flag, F.lit(False)).cast("double") for flag in flags]


def residents(episodes: DataFrame, day: dt.date) -> DataFrame:
    """Episodes resident on ``day`` with their traits and whether they end by
    a move within a year. Columns: episode_id, perm_id, traits, moved_out."""
    moved = (F.col("end_type") == "EXT") & (F.col("end_date") <= F.lit(day + HORIZON))
    return episodes.filter(resident_on(F.col("start_date"), F.col("end_date"), F.lit(day))).select(
        "episode_id",
        "perm_id",
        F.array(*traits(day)).alias("traits"),
        F.coalesce(moved, F.lit(False)).cast("int").alias("moved_out"),
    )


def fit_move_out(episodes: DataFrame, as_of: dt.date) -> LogisticRegressionModel:
    """Logistic model of who moved in the year up to ``as_of``.

    Residents of a year earlier are counted by traits and outcome first, so the
    fit reads at most a few hundred weighted rows however large the register is.
    One more person, half moved and half stayed, keeps the estimate finite when
    nobody or everybody moved, or nobody lived there.
    """
    earlier = residents(episodes, as_of - HORIZON)
    counts = earlier.groupBy("traits", "moved_out").agg(F.count("*").cast("double").alias("people"))
    none = F.array(*[F.lit(0.0) for _ in traits(as_of)])
    half = episodes.sparkSession.createDataFrame([(0, 0.5), (1, 0.5)], "moved_out int, people double")
    counts = counts.unionByName(half.select(none.alias("traits"), "moved_out", "people"))
    # In a fixed order, equal counts give equal coefficients to the last bit.
    counts = stored(counts.repartition(1).sortWithinPartitions("traits", "moved_out", "people"))
    estimator = LogisticRegression(labelCol="moved_out", weightCol="people", regParam=1e-4)
    return estimator.fit(counts.withColumn("features", array_to_vector("traits")))


def score_residents(
    model: LogisticRegressionModel,
    episodes: DataFrame,
    as_of: dt.date,
    observed_until: dt.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Probability of a move within a year for every resident on ``as_of``.

    ``moved_out`` is null while the year isn't fully observed.
    Columns: episode_id, perm_id, moved_out, move_out_probability.
    """
    known = F.lit(as_of + HORIZON <= observed_until)
    scored = model.transform(
        residents(episodes, as_of).select(
            "episode_id",
            "perm_id",
            F.when(known, F.col("moved_out")).alias("moved_out"),
            array_to_vector("traits").alias("features"),
        )
    )
    return scored.select(
        "episode_id",
        "perm_id",
        "moved_out",
        vector_to_array("probability")[1].alias("move_out_probability"),
    )


def separation(scored: DataFrame) -> DataFrame:
    """How well the probabilities tell movers from stayers, where it is known.

    ``auc`` is the chance that a mover has a higher probability than a stayer,
    ties counting half; null without both. The running sum goes over one row per
    distinct probability, of which there are as many as sets of traits.
    Columns: movers, stayers, auc.
    """
    by_probability = (
        scored.filter(F.col("moved_out").isNotNull())
        .groupBy("move_out_probability")
        .agg(F.sum("moved_out").alias("moved"), F.sum(1 - F.col("moved_out")).alias("stayed"))
    )
    up_to = F.sum("stayed").over(Window.orderBy("move_out_probability"))
    ranked = by_probability.withColumn("won", F.col("moved") * (up_to - F.col("stayed") / 2))
    movers, stayers = (F.coalesce(F.sum(c), F.lit(0)) for c in ("moved", "stayed"))
    return ranked.agg(
        movers.alias("movers"),
        stayers.alias("stayers"),
        F.try_divide(F.sum("won"), movers * stayers).alias("auc"),
    )
