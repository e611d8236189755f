"""Allow and block rules for URLs, matched by a sweep over sorted keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demografia.session import stored


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash,
    with A-Z lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_key(host: Column, path: Column) -> Column:
    """Host labels from the top-level domain down, then the path, as bytes.

    All keys that start with a rule's key lie in one interval. Byte 0 ends the
    host, so that ``org`` + ``/a`` is no prefix of ``org.example``.
    """
    labels = F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")
    return F.concat(F.encode(labels, "utf-8"), F.unhex(F.lit("00")), F.encode(path, "utf-8"))


def innermost_rules(events: DataFrame) -> DataFrame:
    """For every probe of ``events``, the innermost rule whose interval is open.

    ``events`` has key, step (1 opens a rule, -1 closes it, 0 is a probe), tie
    and rule. Sorted by key, the open rules are a stack and the running sum of
    the steps is its height. The top of the stack is then the last rule opened
    at the present height. The sorted table is cut into blocks, one per sort
    partition; the height and the last rules with which a block begins come
    from one small row per earlier block and height.
    """
    order = ["key", F.desc("step"), "tie"]  # a rule opens before probes of its own key
    ordered = stored(
        events.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("block", F.shiftrightunsigned("place", 33))
    )
    so_far = Window.partitionBy("block").orderBy("place")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    base = ordered.groupBy("block").agg(F.sum("step").alias("net"))
    base = base.select("block", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("base"))
    levelled = (
        ordered.withColumn("height", F.sum("step").over(so_far))
        .join(base, "block")
        .withColumn("height", F.col("height") + F.col("base"))
    )
    opened = F.when(F.col("step") == 1, F.struct("rule"))
    at_height = Window.partitionBy("height").orderBy("block")
    begins = (
        levelled.groupBy("block", "height")
        .agg(F.max_by(opened, F.when(F.col("step") == 1, F.col("place"))).alias("last"))
        .select(
            "block",
            "height",
            F.last("last", ignorenulls=True)
            .over(at_height.rowsBetween(Window.unboundedPreceding, -1))
            .alias("begin"),
        )
    )
    same_height = Window.partitionBy("block", "height").orderBy("place")
    return (
        levelled.withColumn("top", F.last(opened, ignorenulls=True).over(same_height))
        .filter("step = 0")
        .join(begins, ["block", "height"])
        .withColumn("rule", F.when(F.col("height") > 0, F.coalesce("top", "begin")["rule"]))
        .drop("top", "begin", "base", "height", "block", "place")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every page's url by the longest rule that fits it.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains if the url's path starts with the rule's path. The longest wins:
    the one with the longer host, then the longer path. Returns page_id, host,
    path, rule (host and path of the winner, else null) and verdict
    (``default`` without a rule).

    Each url is looked up once per parent domain. Repeated pages get a row
    each, also when one url has most rows, as probes are told apart by their
    row. Null urls have an empty host and path, which no rule with a host fits.
    Of rules repeating a host and path, the smallest verdict counts. Other
    columns are ignored; empty tables are fine.
    """
    pages = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.monotonically_increasing_id().alias("tie"),
    )
    labels = F.split("host", r"\.", -1)
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    no_rule = F.lit(None).cast("struct<name:string,verdict:string>")
    probes = pages.withColumn("domain", F.explode(parents)).select(
        rule_key(F.col("domain"), F.col("path")).alias("key"),
        F.lit(0).alias("step"),
        "tie",
        "page_id",
        "host",
        "path",
        F.length("domain").alias("domain_length"),
        no_rule.alias("rule"),
    )
    rules = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    key = rule_key(F.col("host"), F.col("path"))
    rule = F.struct(F.concat("host", "path").alias("name"), "verdict")
    # Byte 255 is in no text, so a rule closes behind all keys that start with its own.
    bounds = [
        rules.select(
            at.alias("key"),
            F.lit(step).alias("step"),
            F.lit(0).cast("long").alias("tie"),
            F.lit(None).cast("long").alias("page_id"),
            F.lit(None).cast("string").alias("host"),
            F.lit(None).cast("string").alias("path"),
            F.lit(None).cast("int").alias("domain_length"),
            rule.alias("rule"),
        )
        for at, step in ((key, 1), (F.concat(key, F.unhex(F.lit("FF"))), -1))
    ]
    found = innermost_rules(probes.union(bounds[0]).union(bounds[1]))
    winner = F.max_by("rule", F.when(F.col("rule").isNotNull(), F.col("domain_length")))
    return (
        found.groupBy("tie")
        .agg(
            F.first("page_id").alias("page_id"),
            F.first("host").alias("host"),
            F.first("path").alias("path"),
            winner.alias("rule"),
        )
        .select(
            "page_id",
            "host",
            "path",
            F.col("rule.name").alias("rule"),
            F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
        )
    )
