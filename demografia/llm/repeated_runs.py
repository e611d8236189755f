"""Stretches of a text that repeat a group of words again and again."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run has at least this many words and repeats its first ones this often.
MIN_WORDS = 24
MIN_REPEATS = 3


def common_prefixes(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a sequence in sorted order, and how many items each shares
    with the next one. Both are empty if no two share ``least`` or more.

    Ranks of 1, 2, 4, ... items are formed from two ranks of half the length. They
    sort the suffixes, and comparing them from long to short gives the shared items.
    """
    n = len(codes)
    # Index n stands for the end of the sequence, with rank 0.
    ranks = [np.append(np.unique(codes, return_inverse=True)[1] + 1, 0)]
    length = 1
    while (different := int(ranks[-1].max())) < n:
        after = np.zeros(n, dtype=np.int64)
        after[: max(n - length, 0)] = ranks[-1][length:n]
        pairs = ranks[-1][:n] * np.int64(different + 1) + after
        ranks.append(np.append(np.unique(pairs, return_inverse=True)[1] + 1, 0).astype(np.int32))
        length *= 2
    if length <= least:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    order = np.argsort(ranks[-1][:n])
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][a] == ranks[level][b]
        a[same] += 1 << level
        b[same] += 1 << level
    return order, a - order[:-1]


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple]:
    """All runs of a sequence as (start, length, period), by start, then period.

    A run is a longest stretch with a smallest period, at least ``min_words``
    long and ``min_repeats`` (two or more) times its period.

    Suffixes are united in order of decreasing common prefix, each set keeping its
    positions sorted. Two positions that become neighbours at a distance p, with
    a common prefix of p or more, start a stretch of period p. It is a run if the
    items before both differ; otherwise it continues one that starts earlier.
    The neighbours of a run's start are found at the length that gives its end.
    """
    # A run of period p shares its length less p: the least that this can be.
    least = min(max(min_words - p, (min_repeats - 1) * p) for p in range(1, max(min_words, 2) + 1))
    if len(codes) < max(min_words, min_repeats):
        return []
    order, shared = common_prefixes(codes, least)
    links = np.flatnonzero(shared >= least)
    links = links[np.argsort(-shared[links], kind="stable")]
    order, before = order.tolist(), [None, *codes.tolist()]
    parent: dict[int, int] = {}
    places: dict[int, list[int]] = {}

    def root(i: int) -> int:
        while (up := parent.get(i, i)) != i:
            parent[i] = i = parent.get(up, up)
        return i

    runs = []
    for link, length in zip(links.tolist(), shared[links].tolist()):
        small, large = root(link), root(link + 1)
        few = places.pop(small, None) or [order[small]]
        many = places.pop(large, None) or [order[large]]
        if len(few) > len(many):
            small, large, few, many = large, small, many, few
        parent[small] = large
        places[large] = many
        last = -1
        for i, x in enumerate(few):
            at = bisect_left(many, x)
            left = many[at - 1] if at else -1
            right = many[at] if at < len(many) else -1
            many.insert(at, x)
            following = few[i + 1] if i + 1 < len(few) else None
            pairs = []
            if left >= 0 and left != last:
                pairs.append((left, x))
            if right >= 0 and (following is None or right < following):
                pairs.append((x, right))
            last = x
            for a, b in pairs:
                period = b - a
                whole = length + period
                if whole >= min_words and whole >= min_repeats * period and (a == 0 or before[a] != before[b]):
                    runs.append((a, whole, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(text: str | None, min_words: int, min_repeats: int) -> tuple[list[tuple], str]:
    """The runs of a text's words, and the words with each run cut to its first period."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    runs = find_runs(codes, min_words, min_repeats)
    if runs:
        dropped = np.zeros(len(words), dtype=bool)
        for start, length, period in runs:
            dropped[start + period : start + length] = True
        words = [words[i] for i in np.flatnonzero(~dropped)]
    return runs, b" ".join(words).decode("utf-8", "surrogatepass")


def runs_and_rest(text: Column, min_words: int, min_repeats: int) -> Column:
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        found = [collapse(x, min_words, min_repeats) for x in texts]
        names = ("start", "length", "period")
        return pd.DataFrame(
            {
                "runs": [[dict(zip(names, run)) for run in runs] for runs, _ in found],
                "collapsed": [rest for _, rest in found],
            }
        )

    return search(text)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Find the stretches in which each text repeats the same words.

    Words are separated by ASCII white space and compared exactly. A run is a
    longest stretch of words with a smallest period p, at least ``min_words`` and
    ``min_repeats`` * p long.

    Returns doc_id, runs (start, length and period in words, from word 0, by start,
    then period) and collapsed: the words joined by spaces, without those that any
    run holds after its first period. Whole texts are searched. Null texts count as
    empty; repeated rows get a row each; other columns are ignored; an empty table
    gives an empty result.
    """
    found = docs.select("doc_id", runs_and_rest(F.col("text"), min_words, min_repeats).alias("found"))
    return found.select("doc_id", "found.runs", "found.collapsed")
