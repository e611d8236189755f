"""Near-duplicate detection by SimHash fingerprints.

Fingerprints are 64-bit sums of shingle hashes; documents are linked when
their fingerprints differ in a few bits, found by a self-join of a binary trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demografia.llm.components import connected_components
from demografia.session import stored

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Shingles whose bits are added up at a time.
BITS_AT_ONCE = 1 << 16

# Node pairs of the trie that are followed at a time.
PAIRS_AT_ONCE = 1 << 20


def text_fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    Words are separated by ASCII whitespace, A-Z are lower-cased. A bit is set
    if more than half of the shingles' XXH64 values have it. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    count = len(words) - shingle_words + 1
    having = np.zeros(64, dtype=np.int64)
    for start in range(0, count, BITS_AT_ONCE):
        part = words[start : start + BITS_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words)))
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles], dtype="<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        having += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * having > count).tolist())


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``text_fingerprint`` as a column of (signed) longs."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = [text_fingerprint(x, shingle_words) for x in texts]
        return pd.Series(np.array(found, dtype=np.uint64).view(np.int64))

    return fingerprints(text)


class Forest:
    """Disjoint sets over 0..n-1 as an array of roots, joined in bulk."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            high = np.maximum(self.root[a], self.root[b])
            low = np.minimum(self.root[a], self.root[b])
            apart = high != low
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            self.root[high[apart]] = low[apart]
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def trie_links(values: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """Root of every value when values within ``max_bits`` bits are linked.

    ``values`` are distinct sorted unsigned 64-bit numbers. They form a binary
    trie whose nodes are ranges of the array. Pairs of nodes are followed from
    the nodes at ``depth`` (each with itself) towards the leaves, adding a bit
    of difference where the two take different branches; a pair is given up
    beyond ``max_bits``. Only links between values that share their first
    ``depth`` bits are found. Returns indexes into ``values``.
    """
    forest = Forest(len(values))
    top = values >> np.uint64(64 - depth)
    starts = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
    ends = np.r_[starts[1:], len(values)]
    wide = ends - starts > 1
    starts, ends = starts[wide], ends[wide]
    # Node pairs still to follow: level, two ranges and the differing bits.
    waiting = [(depth, starts, ends, starts, ends, np.zeros(len(starts), dtype=np.int8))]
    while waiting:
        level, a0, a1, b0, b1, apart = waiting.pop()
        if len(a0) > PAIRS_AT_ONCE:
            half = len(a0) // 2
            waiting.append((level, *(x[:half] for x in (a0, a1, b0, b1, apart))))
            waiting.append((level, *(x[half:] for x in (a0, a1, b0, b1, apart))))
            continue
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaf.any():
            a, b = a0[leaf], b0[leaf]
            near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
            forest.join(a[near], b[near])
            a0, a1, b0, b1, apart = (x[~leaf] for x in (a0, a1, b0, b1, apart))
        if not len(a0):
            continue
        # A range splits where the next bit turns from 0 to 1.
        a_half, b_half = _split(values, a0, a1, level), _split(values, b0, b1, level)
        same = a0 == b0
        more = apart + 1
        pairs = [
            (a0, a_half, b0, b_half, apart),
            (a_half, a1, b_half, b1, apart),
            (a0, a_half, b_half, b1, more),
            tuple(x[~same] for x in (a_half, a1, b0, b_half, more)),
        ]
        a0, a1, b0, b1, apart = (np.concatenate(x) for x in zip(*pairs))
        alone = (a0 == b0) & (a1 - a0 == 1)
        keep = (a1 > a0) & (b1 > b0) & (apart <= max_bits) & ~alone
        if keep.any():
            waiting.append((level + 1, *(x[keep] for x in (a0, a1, b0, b1, apart))))
    return forest.root


def _split(values: np.ndarray, start: np.ndarray, end: np.ndarray, level: int) -> np.ndarray:
    """First index in each range whose bit at ``level`` is 1, by bisection."""
    bit = np.uint64(1) << np.uint64(63 - level)
    low, high = start.copy(), end.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (values[np.minimum(middle, len(values) - 1)] & bit) != 0
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints are close.

    ``prints`` has one row (print, node) per distinct fingerprint. Of
    ``max_bits + 1`` equal pieces of two close fingerprints one is identical,
    so each fingerprint goes once per piece, rotated to start with it, to the
    task that owns the value of that piece. There the trie below the piece is
    joined with itself. Fingerprints already connected in a task need no more
    links: at most one link per fingerprint and piece is returned.
    """
    pieces = max_bits + 1
    depth = 64 // pieces
    turned = [
        F.struct(
            F.lit(i).alias("piece"),
            F.shiftleft("print", i * depth)
            .bitwiseOR(F.shiftrightunsigned("print", 64 - i * depth) if i else F.lit(0))
            .alias("value"),
        )
        for i in range(pieces)
    ]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = pd.DataFrame({"piece": [], "value": [], "node": []}, dtype="int64")
        rows = pd.concat([none, *batches])
        for _, own in rows.groupby("piece"):
            values = own["value"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(values)
            nodes = own["node"].to_numpy(np.int64)[order]
            roots = trie_links(values[order], depth, max_bits)
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            yield pd.DataFrame({"a": nodes[linked], "b": nodes[roots[linked]]})

    return (
        prints.select("node", F.explode(F.array(*turned)).alias("t"))
        .select("t.piece", "t.value", "node")
        .withColumn("top", F.shiftrightunsigned("value", 64 - depth))
        .repartition("piece", "top")
        .select("piece", "value", "node")
        .mapInPandas(links, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are connected by close pairs.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id reachable over links of at most ``max_bits`` differing bits. Null
    and blank texts have fingerprint zero and are linked like any other.
    Repeated rows get a row each; other columns are ignored; an empty table
    gives an empty result. Equal fingerprints are one node of the trie, so a
    text with very many copies costs no more than one without.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")))
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("node")))
    groups = prints.join(connected_components(near_links(prints, max_bits)), "node", "left")
    groups = groups.select("print", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "print").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
