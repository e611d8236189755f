"""Held-out evaluation: regression error, confusion counts and the
classification report. Every figure comes from one small aggregate of the
predictions (four counts for a binary model); 0/0 is 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(2 * p * r, p + r)


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp (0 when none)."""
    a, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    return pred.agg(
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
    )


def _class_metrics(counts: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    return counts.select(
        "*",
        p0.alias("p0"), r0.alias("r0"), _f1(p0, r0).alias("f0"),
        p1.alias("p1"), r1.alias("r1"), _f1(p1, r1).alias("f1"),
        (tn + fp).alias("s0"), (fn + tp).alias("s1"),
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Four rows, zero cells included. Columns: actual, predicted, n."""
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).cast("bigint").alias("n"))
                    for a, p, c in cells
                ]
            )
        )
    )


def confusion_report(counts: DataFrame) -> DataFrame:
    """Confusion cells with the precision, recall and F1 of the row's actual
    class. Columns: actual, predicted, n, precision, recall, f1."""
    m = _class_metrics(counts)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return m.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("actual"),
                        F.lit(p).alias("predicted"),
                        F.col(c).cast("bigint").alias("n"),
                        F.col(f"p{a}").alias("precision"),
                        F.col(f"r{a}").alias("recall"),
                        F.col(f"f{a}").alias("f1"),
                    )
                    for a, p, c in cells
                ]
            )
        )
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy (in f1),
    macro and support-weighted averages.
    Columns: label, precision, recall, f1, support."""
    m = _class_metrics(counts)
    n = F.col("s0") + F.col("s1")
    acc = _ratio(F.col("tn") + F.col("tp"), n)

    def row(label, p, r, f, s):
        return F.struct(
            F.lit(label).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    def weighted(k):
        return _ratio(F.col(f"{k}0") * F.col("s0") + F.col(f"{k}1") * F.col("s1"), n)

    return m.select(
        F.inline(
            F.array(
                row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
                row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
                row("accuracy", F.lit(None), F.lit(None), acc, n),
                row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
                    (F.col("f0") + F.col("f1")) / 2, n),
                row("weighted avg", weighted("p"), weighted("r"), weighted("f"), n),
            )
        )
    )


def mean_absolute_error(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> Column:
    return F.avg(F.abs(F.col(label) - F.col(prediction)))
