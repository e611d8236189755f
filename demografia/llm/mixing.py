"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demografia.llm.common import SPACES, running_totals, word_count
from demografia.session import stored

# Weights given to the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)

# Words of the mix, as a share of all words of the corpus.
MIX_SHARE = 1.5

# A source is repeated at most this often.
MAX_EPOCHS = 2.0


def source_targets(
    sized: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Words to take from each source: its weighted share, capped.

    A source's share of the mix is level * weight, but at most ``max_epochs``
    times its size; what is cut off raises the level of the others. Sources are
    filled in order of the level that their cap stands for. While sources are
    rightly capped the level of the rest rises, afterwards it falls, so the
    final level is the largest one seen. Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.row_number().over(by_name) - 1) % len(weights) + 1,
    )
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(
        F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(mix_share))
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumns({"weight": weight, "cap": cap, "total": total})
        .withColumn("level", (F.col("total") - capped) / open_weight)
        .select(
            "source",
            "source_size",
            F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"),
        )
    )


def mix_documents(docs: DataFrame, seed: int = 42, **shares) -> DataFrame:
    """How many words of every document the mix takes.

    Returns doc_id, size (words), source_size, target (words wanted from its
    source), taken, copies (whole repetitions) and part (words of a further,
    partial repetition, else 0). Each source is repeated whole as often as fits
    its target. The rest is filled with documents in an order drawn by
    ``seed``; the last of them is cut at the word that meets the target.
    ``shares`` are the settings of ``source_targets``.

    Null texts have size 0; null sources form one source; repeated rows are
    documents of their own; other columns are ignored; an empty table gives an
    empty result.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.xxhash64("doc_id", F.lit(seed)).alias("order"),
        )
    )
    targets = stored(
        source_targets(sized, **shares).withColumn(
            "number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        )
    )
    rows = sized.join(
        targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    wanted = F.round(F.col("target")) - F.col("copies") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), wanted - F.col("before"))).cast("long")
    return (
        running_totals(rows, "number", "order", "doc_id", "size", "before")
        .withColumn("copies", F.coalesce(epochs, F.lit(0)).cast("long"))
        .withColumn("part", part)
        .withColumn(
            "copies",
            F.col("copies")
            + ((F.col("part") == F.col("size")) & (F.col("size") > 0)).cast("long"),
        )
        .withColumn("part", F.when(F.col("part") < F.col("size"), F.col("part")).otherwise(0))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size") + F.col("part")).alias("taken"),
            "copies",
            "part",
        )
    )


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its ``words``-th word."""
    pattern = F.concat(F.lit(f"^(?:[{SPACES}]*+[^{SPACES}]++){{"), words.cast("string"), F.lit("}+"))
    return F.regexp_substr(text, pattern)


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents that ``mix`` takes, repeated and cut as it says.

    Keeps the columns of ``docs``. A repeated document has one row per
    repetition, with the same doc_id.
    """
    plan = mix.dropDuplicates(["doc_id"]).select(
        "doc_id",
        F.concat(
            F.array_repeat(F.lit(-1).cast("long"), F.col("copies").cast("int")),
            F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<long>")),
        ).alias("_takes"),
    )
    cut = F.when(F.col("_take") < 0, F.col("text")).otherwise(
        first_words(F.col("text"), F.abs("_take"))
    )
    return (
        docs.join(plan, "doc_id")
        .withColumn("_take", F.explode("_takes"))
        .withColumn("text", cut)
        .select(*docs.columns)
    )
