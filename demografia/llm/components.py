"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demografia.session import stored


def _hooked(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hook the neighbours of every node to the smallest of them.

    ``edges`` are pairs (high, low), high > low. With ``both_ways``, a node's
    larger neighbours are hooked to the smallest node around it; without, its
    smaller neighbours and the node itself are.
    """
    around = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        around = around.union(edges.select("low", "high"))
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    pairs = around.join(least, "node").withColumn("least", F.least("node", "least"))
    if both_ways:
        pairs = pairs.filter("other > node").select(F.col("other").alias("high"), "least")
    else:
        pairs = pairs.select(
            F.when(F.col("other") == F.col("least"), F.col("node"))
            .otherwise(F.col("other"))
            .alias("high"),
            "least",
        )
    return pairs.withColumnRenamed("least", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns of longs; the result has node and component, and
    leaves out nodes without a link to another node. Alternates the two
    hookings until every component is a star around its smallest node. That
    takes a number of turns logarithmic in the size of a component, and every
    step is an aggregation or a join, so no component has to fit in a task.
    """
    a, b = links.columns
    edges = stored(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before = None
    while (now := edges.agg(mark).first()[0]) != before:
        before = now
        edges = stored(_hooked(_hooked(edges, both_ways=True), both_ways=False))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
