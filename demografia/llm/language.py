"""Language identification with string kernels.

The kernel of two texts is the number of character n-grams (1 to ``MAX_GRAM``
characters) present in both, divided by the geometric mean of the numbers
present in each. A kernel ridge regression separates each language from the
rest, approximated by the kernel's values with a set of landmark texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_GRAM = 4

# N-grams are numbered by a hash of this many bits.
GRAM_BITS = 16

# Labelled texts per language that the model is fitted on, about.
SAMPLE = 400

LANDMARKS = 256
RIDGE = 0.1

# Texts scored in one matrix product.
TEXTS_AT_ONCE = 64

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def present_grams(text: str) -> np.ndarray:
    """Numbers of the n-grams present in a lower-cased text, ascending."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    present = np.zeros(1 << GRAM_BITS, dtype=bool)
    grams = np.zeros(len(codes), dtype=np.uint32)
    for length in range(1, MAX_GRAM + 1):
        if len(codes) < length:
            break
        grams = (grams[: len(codes) - length + 1] + codes[length - 1 :]) * np.uint32(0x9E3779B1)
        grams ^= grams >> np.uint32(15)
        present[(grams * np.uint32(0x85EBCA77)) >> np.uint32(32 - GRAM_BITS)] = True
    return np.flatnonzero(present)


def presence_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """One row per text, scaled so that products of rows are kernel values."""
    rows = np.zeros((len(sets), 1 << GRAM_BITS), dtype=np.float32)
    for row, present in zip(rows, sets):
        row[present] = 1 / np.sqrt(max(len(present), 1))
    return rows


@dataclass
class LanguageModel:
    """``weights`` has a row per n-gram and a column per language."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, sets: list[np.ndarray]) -> np.ndarray:
        """Regression values, about 1 for the language of a text and -1 for others."""
        return presence_matrix(sets) @ self.weights


def fit(sets: list[np.ndarray], labels: list[str], seed: int = 42) -> LanguageModel:
    """Fit the regressions on labelled n-gram sets.

    With the kernel K between landmarks, a text's kernel values k map to the
    features k K^(-1/2), in which the ridge regression is solved. The kernel
    values are products with the landmarks' rows, so these are multiplied into
    the weights once, and scoring a batch of texts is a single product.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), dtype=np.float32))
    targets = np.array([[1.0 if x == y else -1.0 for y in languages] for x in labels])
    chosen = np.random.default_rng(seed).permutation(len(sets))[:LANDMARKS]
    marks = presence_matrix([sets[i] for i in chosen])
    parts = range(0, len(sets), LANDMARKS)
    kernel = np.vstack([presence_matrix(sets[i : i + LANDMARKS]) @ marks.T for i in parts])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    whole = values > 1e-6 * values.max()
    root = vectors[:, whole] / np.sqrt(values[whole])
    features = kernel @ root
    square = features.T @ features + RIDGE * np.eye(features.shape[1])
    solved = root @ np.linalg.solve(square, features.T @ targets)
    return LanguageModel(languages, (marks.T @ solved).astype(np.float32))


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit the model on about ``sample`` texts of each language.

    ``labelled`` has doc_id, text and lang. Texts are drawn by a hash of their
    doc_id. Tasks reduce them to their n-grams before they reach the driver, so
    that it holds at most 2^16 numbers for each. Rows without a language or
    without a letter are left out.
    """
    labelled = labelled.filter("lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return fit([], [])

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[bool(LETTER.search(x)) for x in batch["text"]]]
            sets = [present_grams(x).astype("<u2").tobytes() for x in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "grams": sets})

    chance = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, sample / n)])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11) / F.lit(2.0**53)
    rows = (
        labelled.filter("text is not null")
        .filter(draw < chance[F.col("lang")])
        .select("doc_id", "lang", "text")
        .mapInPandas(grams, "doc_id long, lang string, grams binary")
        .toPandas()
        .sort_values(["doc_id", "grams"])
    )
    sets = [np.frombuffer(x, dtype="<u2") for x in rows["grams"]]
    return fit(sets, rows["lang"].tolist())


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang, score (0 to 1, how clearly the language won) and
    letter, whether the text has a letter.

    The language with the highest value wins, the first by name of equal ones.
    Null texts, texts without a letter, and all texts under a model fitted on
    nothing are ``und`` with score 0; numerals like ``½`` are no letters. Whole texts
    are used, however long. Each row gets its own answer, also a repeated one.
    """

    @F.pandas_udf("lang string, score double, letter boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        letter = [bool(x and LETTER.search(x)) for x in texts]
        found = pd.DataFrame(
            {"lang": UNKNOWN, "score": 0.0, "letter": letter}, index=range(len(texts))
        )
        known = [i for i, has in enumerate(letter) if has and model.languages]
        for start in range(0, len(known), TEXTS_AT_ONCE):
            rows = known[start : start + TEXTS_AT_ONCE]
            scores = model.scores([present_grams(texts.iloc[i]) for i in rows])
            best = scores.argmax(axis=1)
            found.loc[rows, "lang"] = [model.languages[i] for i in best]
            found.loc[rows, "score"] = np.clip((scores.max(axis=1) + 1) / 2, 0, 1).astype(float)
        return found

    return identify(text)
