"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Whitespace that separates words: space and the ASCII controls tab to return.
SPACES = r"\x20\x09-\x0D"

# Leading bits of an order hash that name a block of ``running_totals``.
BLOCK_BITS = 12


def word_count(text: Column) -> Column:
    """Number of whitespace-separated words; 0 for a null text."""
    marks = F.regexp_replace(text, f"[{SPACES}]*+[^{SPACES}]++", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def running_totals(
    rows: DataFrame, group: str, order: str, tie: str, value: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of each group.

    ``order`` is a column of 64-bit hashes, ``tie`` breaks equal ones. A group
    is cut into blocks by the leading bits of the hash, so that a group with
    most of the rows is still summed by many tasks: totals within each block
    are offset by the total of the blocks before it. ``rows`` is read twice
    and should be a written table.
    """
    rows = rows.withColumn("_block", F.shiftrightunsigned(F.col(order), 64 - BLOCK_BITS))
    earlier_blocks = (
        Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        rows.groupBy(group, "_block")
        .agg(F.sum(value).alias("_sum"))
        .select(
            group, "_block", F.coalesce(F.sum("_sum").over(earlier_blocks), F.lit(0)).alias("_before")
        )
    )
    earlier_rows = (
        Window.partitionBy(group, "_block")
        .orderBy(order, tie)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)))
        .join(offsets, [group, "_block"])
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_block", "_before", "_inside")
    )
