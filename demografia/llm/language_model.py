"""Scoring of texts with a log-bilinear language model.

Word counts cover the whole training corpus. The model predicts a word from the
one before: the value of word w after context c is context[c] . target[w] + bias[w],
normalised over all words. Every word seen at least ``MIN_COUNT`` times has a vector and
a bias of its own, so the model grows with the corpus. It is trained by
noise-contrastive estimation on the counts of all neighbouring words: first the
contexts, then, spread over the cluster, the words, whose fits don't depend on
each other once the contexts are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demografia.llm.common import SPACES
from demografia.session import stored

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# The end of a text is a token too. No word is empty, so this stands for it.
END = ""

# Kinds of context. The most frequent words are one each; other words of the
# table below count as the one they resemble most; 0 stands for all the rest.
CONTEXTS = 1024

# Least count of a word with a vector of its own, which has 33 numbers to learn.
MIN_COUNT = 100

# Most frequent words, at most so many and of so many bytes, that every task
# holds with their vectors. Those of all other words are joined.
FREQUENT = 200_000
FREQUENT_BYTES = 64

# Length of the vectors, noise words per word, and steps of the training.
VECTOR = 32
NOISE = 10
STEPS = 200
WORD_STEPS = 40
RATE = 0.1

# Tokens scored, and words fitted, in one matrix product.
BLOCK = 4096


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII whitespace with A-Z lower-cased, then the end."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    words.append(END.encode())
    return words


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token occurs: word and count."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(f"[^{SPACES}]+"), F.lit(0))
    return (
        docs.select(F.explode(F.array_append(words, F.lit(END))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("count"))
    )


def frequent_words(counts: DataFrame) -> pd.DataFrame:
    """The most frequent words and their counts, at most ``FREQUENT``, by falling count.

    The least count that fits comes from a histogram, so no task sorts the words.
    """
    short = counts.filter(F.octet_length("word") <= FREQUENT_BYTES)
    level = F.floor(F.log2("count") * 16)
    levels = sorted(short.groupBy(level.alias("level")).count().collect(), reverse=True)
    room = np.cumsum([row["count"] for row in levels]) <= FREQUENT
    fits = [row["level"] for row, ok in zip(levels, room) if ok]
    top = short.filter(level >= fits[-1] if fits else F.lit(False)).toArrow().to_pandas()
    return top.sort_values(["count", "word"], ascending=[False, True], ignore_index=True)


def count_neighbours(docs: DataFrame, top: pd.DataFrame, number: dict[bytes, int]) -> DataFrame:
    """What precedes each word, over all of ``docs``.

    Returns word, class (its own kind of context, else 0), total and before: how
    often each kind of context precedes it. A text is preceded by an end.
    Words known to be too rare for a vector are counted together, as null.
    """
    own = int((top["count"] >= MIN_COUNT).sum())
    kinds = min(own, CONTEXTS - 1)
    names = [*top["word"][:own], None]
    # Then no other word, unless too long for the table, can have a vector.
    complete = own < len(top)
    shared = docs.sparkSession.sparkContext.broadcast((number, names))

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, known = shared.value
        for batch in batches:
            others: dict[bytes, int] = {}
            keys = []
            for text in batch["text"]:
                words = tokens(text)
                ids = np.fromiter((places.get(w, -1) for w in words), np.int64, len(words))
                before = np.r_[ids[-1], ids[:-1]]
                unlisted = np.flatnonzero(ids < 0).tolist()
                if complete:
                    unlisted = [i for i in unlisted if len(words[i]) > FREQUENT_BYTES]
                ids[(ids < 0) | (ids > own)] = own
                ids[unlisted] = [own + 1 + others.setdefault(words[i], len(others)) for i in unlisted]
                keys.append(ids * CONTEXTS + np.where(before < kinds, before + 1, 0))
            if not keys:
                continue
            pair, times = np.unique(np.concatenate(keys), return_counts=True)
            word, context = np.divmod(pair, CONTEXTS)
            listed = np.array([*known, *(w.decode("utf-8", "surrogatepass") for w in others)], dtype=object)
            yield pd.DataFrame(
                {
                    "word": listed[word],
                    "class": np.where(word < kinds, word + 1, 0),
                    "context": context,
                    "count": times,
                }
            )

    return (
        docs.select("text")
        .mapInPandas(pairs, "word string, class int, context int, count long")
        .groupBy("word", "class", "context")
        .agg(F.sum("count").alias("count"))
        .groupBy("word", "class")
        .agg(F.sum("count").alias("total"), F.collect_list(F.struct("context", "count")).alias("before"))
    )


def train_contexts(counts: np.ndarray, seed: int = 42) -> np.ndarray:
    """Vectors of the contexts, from how often each class follows each context.

    Noise-contrastive estimation teaches the model to tell the words that did follow
    from ``NOISE`` times as many drawn by frequency. Both are given by their
    numbers for every pair, so a step covers the whole corpus and the expected
    noise in a few matrix products.
    """
    rng = np.random.default_rng(seed)
    size = len(counts)
    total = max(counts.sum(), 1)
    unigram = (counts.sum(axis=0) + 1) / (counts.sum() + size)
    real = (counts / total).astype(np.float32)
    noise = (NOISE * np.outer(counts.sum(axis=1) / total, unigram)).astype(np.float32)
    offset = np.log(NOISE * unigram).astype(np.float32)
    context, target = rng.normal(0, 0.1, (2, size, VECTOR)).astype(np.float32)
    bias = np.log(unigram).astype(np.float32)
    squares = [np.full_like(x, 1e-12) for x in (context, target, bias)]
    for _ in range(STEPS):
        odds = context @ target.T + (bias - offset)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        miss = real - (real + noise) * chance
        steps = (miss @ target, miss.T @ context, miss.sum(axis=0))
        for value, step, square in zip((context, target, bias), steps, squares):
            square += step * step
            value += RATE * step / np.sqrt(square)
    return context


def fit_words(before: np.ndarray, context: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Vector and bias of each word, given how often each context precedes it.

    The same estimation with the contexts held fixed: one row of ``before`` per
    word, ``shares`` the share of each context in the corpus. The bias is relative
    to the log of the word's own share. A word's vector is drawn to zero with the
    weight of one observation.
    """
    total = before.sum(axis=1, keepdims=True)
    real = (before / total).astype(np.float32)
    both = real + (NOISE * shares).astype(np.float32)
    inputs = np.c_[context, np.ones(len(context))].astype(np.float32)
    pull = np.r_[np.ones(VECTOR), 0].astype(np.float32) / total.astype(np.float32)
    value = np.zeros((len(before), VECTOR + 1), dtype=np.float32)
    square = np.full_like(value, 1e-12)
    for _ in range(WORD_STEPS):
        odds = value @ inputs.T - np.float32(np.log(NOISE))
        step = (real - both / (1 + np.exp(-np.clip(odds, -30, 30)))) @ inputs - pull * value
        square += step * step
        value += RATE * step / np.sqrt(square)
    return value


@dataclass
class ScoreTables:
    """What every task needs to score a text.

    ``number`` maps a frequent word to its place. By place: ``logs`` has
    log10(count + 1), ``kind`` the word's kind as a context, and ``target`` its vector
    and bias, for the first words only; all others share what is left over.
    ``context`` has the contexts' vectors with a 1 for the bias, ``norm`` the log of
    their normalising sums, and ``rest`` the log10 probability, after each context, of
    a word without a vector that was never seen.
    """

    number: dict[bytes, int]
    logs: np.ndarray
    kind: np.ndarray
    target: np.ndarray
    context: np.ndarray
    norm: np.ndarray
    rest: np.ndarray

    def log_probability(self, kinds: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Log10 probability of words with the given vectors, each after its context."""
        values = np.einsum("ij,ij->i", self.context[kinds], targets, dtype=np.float64)
        return (values - self.norm[kinds]) / np.log(10)


def train(docs: DataFrame) -> tuple[DataFrame, int, int, ScoreTables]:
    """Learn from all of ``docs``.

    Returns the words outside the table (word, count and vector, if any), the
    number of tokens and of distinct tokens, and the table.
    """
    counts = stored(count_tokens(docs))
    total, distinct, fitted = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") >= MIN_COUNT)
    ).first()
    top = frequent_words(counts)
    number = {word.encode("utf-8", "surrogatepass"): i for i, word in enumerate(top["word"])}
    neighbours = stored(count_neighbours(docs, top, number))
    has_vector = F.col("word").isNotNull() & (F.col("total") >= MIN_COUNT)

    follow = class_counts(neighbours, F.col("class"))
    context = train_contexts(follow)
    shares = follow.sum(axis=1) / max(total, 1)
    inputs = np.c_[context, np.ones(CONTEXTS)].astype(np.float32)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = batch.iloc[start : start + BLOCK]
                before = np.zeros((len(rows), CONTEXTS), dtype=np.float32)
                row = np.repeat(np.arange(len(rows)), rows["contexts"].map(len))
                before[row, np.concatenate(list(rows["contexts"]))] = np.concatenate(list(rows["counts"]))
                value = fit_words(before, context, shares)
                value[:, -1] += np.log(rows["total"].to_numpy() / total)
                yield pd.DataFrame({"word": rows["word"], "count": rows["total"], "vector": list(value)})

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(CONTEXTS)
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = np.stack(list(batch["vector"].iloc[start : start + BLOCK]))
                found += np.exp(inputs @ block.T, dtype=np.float64).sum(axis=1)
        yield pd.DataFrame({"context": np.arange(CONTEXTS), "total": found})

    vectors = stored(
        neighbours.filter(has_vector)
        .select("word", "total", F.col("before.context").alias("contexts"), F.col("before.count").alias("counts"))
        .repartition(fitted // BLOCK + 8)
        .mapInPandas(fit, "word string, count long, vector array<float>")
    )
    sum_by_context = np.zeros(CONTEXTS)
    for row in vectors.mapInPandas(sums, "context int, total double").groupBy("context").sum("total").collect():
        sum_by_context[row[0]] = row[1]

    # Words without a vector are one word to the model, shared by smoothed counts.
    others = class_counts(neighbours.filter(~has_vector), F.lit(0))[:, 0]
    smoothed = others.sum() + distinct - fitted + 1
    value = fit_words((others + shares + 1e-9)[None, :], context, shares)[0]
    value[-1] += np.log(smoothed / (total + distinct + 1))
    other_values = (inputs @ value).astype(np.float64)
    norm = np.log(sum_by_context + np.exp(other_values))
    rest = (other_values - norm) / np.log(10) - np.log10(smoothed)

    least = int(top["count"].min()) if len(top) else total + 1
    listed = (F.col("count") >= least) & (F.octet_length("word") <= FREQUENT_BYTES)
    held = vectors.filter(listed).toArrow().to_pandas()
    target = np.zeros((len(held), VECTOR + 1), dtype=np.float32)
    for word, vector in zip(held["word"], held["vector"]):
        target[number[word.encode("utf-8", "surrogatepass")]] = vector
    logs = np.log10(top["count"].to_numpy(np.float64) + 1)
    tables = ScoreTables(number, logs, context_kinds(target, len(top)), target, inputs, norm, rest)
    unlisted = counts.filter(~listed).join(vectors.filter(~listed).drop("count"), "word", "left")
    return unlisted, total, distinct, tables


def class_counts(neighbours: DataFrame, group: Column) -> np.ndarray:
    """How often each class of words, given by ``group``, follows each kind of context."""
    found = (
        neighbours.select(group.alias("class"), F.explode("before").alias("b"))
        .groupBy("b.context", "class")
        .agg(F.sum("b.count").alias("count"))
        .toArrow()
        .to_pandas()
    )
    counts = np.zeros((CONTEXTS, CONTEXTS))
    counts[found["context"].to_numpy(np.int64), found["class"].to_numpy(np.int64)] = found["count"]
    return counts


def context_kinds(target: np.ndarray, words: int) -> np.ndarray:
    """The kind of context that each of the most frequent words is.

    The first have their own. Another with a vector is taken for the one of them
    with the most similar vector, as it occurs in the same places.
    """
    own = min(len(target), CONTEXTS - 1)
    kinds = np.zeros(words, dtype=np.int64)
    kinds[:own] = np.arange(own) + 1
    unit = target[:, :VECTOR] / np.maximum(np.linalg.norm(target[:, :VECTOR], axis=1, keepdims=True), 1e-9)
    for start in range(own, len(target), BLOCK):
        block = unit[start : start + BLOCK]
        kinds[start : start + len(block)] = (block @ unit[:own].T).argmax(axis=1) + 1
    return kinds


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every document after learning from those for which ``learn`` holds.

    Returns doc_id, held_out (not learned from), n_tokens, n_known (tokens that
    the training documents have), train_tokens, base_score (log10 probability
    by smoothed word counts alone) and score, that of the language model.
    Words seen fewer than ``MIN_COUNT`` times share one probability after each
    context, by smoothed counts.

    Null texts count as empty: they have one token, the end. Repeated rows get
    a row each; other columns are ignored; an empty table gives an empty
    result. With nothing to learn from, all words are equally unlikely.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learned"))
    unlisted, total, distinct, tables = train(docs.filter("learned"))
    shared = spark.sparkContext.broadcast(tables)
    parts = "n_tokens long, n_known long, logs double, score double, rare array<string>, after array<int>"

    @F.pandas_udf(parts)
    def score(texts: pd.Series) -> pd.DataFrame:
        t = shared.value
        rows = []
        for text in texts:
            words = tokens(text)
            places = np.array([t.number.get(w, -1) for w in words])
            known = places >= 0
            logs = np.zeros(len(words))
            logs[known] = t.logs[places[known]]
            kinds = np.zeros(len(words), dtype=np.int64)
            kinds[known] = t.kind[places[known]]
            after = np.r_[kinds[-1], kinds[:-1]]
            own = known & (places < len(t.target))
            found = t.rest[after[~own]].sum() + logs[~own].sum()
            where = np.flatnonzero(own)
            for start in range(0, len(where), BLOCK):
                block = where[start : start + BLOCK]
                found += t.log_probability(after[block], t.target[places[block]]).sum()
            rare = np.flatnonzero(~known)
            rows.append(
                (
                    len(words),
                    int(known.sum()),
                    float(logs.sum()),
                    float(found),
                    [words[i].decode("utf-8", "surrogatepass") for i in rare],
                    after[rare],
                )
            )
        return pd.DataFrame(rows, columns=["n_tokens", "n_known", "logs", "score", "rare", "after"])

    scored = stored(
        docs.select(
            "doc_id", "learned", F.monotonically_increasing_id().alias("row"), score("text").alias("s")
        ).select("doc_id", "learned", "row", "s.*")
    )
    contexts = spark.createDataFrame(
        [(i, x.tolist(), float(n), float(r)) for i, (x, n, r) in enumerate(zip(tables.context, tables.norm, tables.rest))],
        "after int, context array<float>, norm double, rest double",
    )
    # A word outside the table was taken for one never seen; this sets it right.
    product = F.aggregate(
        F.zip_with("vector", "context", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda x, y: x + y
    )
    log_count = F.log10(F.col("count") + 1)
    more = F.when(F.col("vector").isNull(), log_count).otherwise(
        (product - F.col("norm")) / F.lit(float(np.log(10))) - F.col("rest")
    )
    rare = (
        scored.select("row", F.explode(F.arrays_zip("rare", "after")).alias("r"))
        .select("row", F.col("r.rare").alias("word"), "r.after")
        .join(unlisted, "word")
        .join(F.broadcast(contexts), "after")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(log_count).alias("rare_logs"), F.sum(more).alias("rare_score"))
    )
    rare_known, rare_logs, rare_score = (
        F.coalesce(c, F.lit(0)) for c in ("rare_known", "rare_logs", "rare_score")
    )
    return scored.drop("rare", "after").join(rare, "row", "left").select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + rare_known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (
            F.col("logs") + rare_logs - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))
        ).alias("base_score"),
        (F.col("score") + rare_score).alias("score"),
    )
