"""Removal of lines that many documents share.

Two Bloom filters find lines that occur again: the first holds the lines seen
once, the second those seen a second time. Only lines in the second are
shuffled, as 128-bit digests, to count their documents exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demografia.llm.simhash import LOWER
from demografia.session import stored

SPACES = " \t\n\x0b\f\r"

# Shorter lines always stay.
MIN_LENGTH = 20
# Documents that a line must occur in to be dropped.
MIN_DOCUMENTS = 3

# Bits of each filter, as a power of two: 64 MB. About 16 bits a line keep nearly
# all lines that occur once out of the shuffle. With fewer more of them are
# shuffled; the result is the same.
FILTER_BITS = 29
# Bits of the pieces in which the filters are put together.
PIECE_BITS = 22


def line_digests(text: str | None, min_length: int) -> list[bytes | None]:
    """A digest for each line of a text, None for lines that are too short.

    Lines are compared without white space at both ends and with A-Z in lower case.
    """
    lower = (text or "").encode("utf-8", "surrogatepass").translate(LOWER)
    keys = [line.strip(SPACES) for line in lower.decode("utf-8", "surrogatepass").split("\n")]
    return [
        xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass")) if len(key) >= min_length else None
        for key in keys
    ]


def bit_places(digests: list[bytes], filter_bits: int) -> np.ndarray:
    """The two bits of each digest, one row a digest."""
    halves = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)
    return (halves & np.uint64((1 << filter_bits) - 1)).astype(np.int64)


def seen_twice(docs: DataFrame, min_length: int, filter_bits: int = FILTER_BITS) -> np.ndarray:
    """The filter of lines found in two or more documents, as packed bits.

    Each task sends the bits that its documents set, once or again. They are put
    together piece by piece: a bit set in the first filter by two tasks is set
    in the second. The size of the result doesn't depend on the corpus.
    """
    piece_bits = min(PIECE_BITS, filter_bits)

    def set_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [x for text in batch["text"] for x in {*line_digests(text, min_length)} - {None}]
            places, times = np.unique(bit_places(lines, filter_bits), return_counts=True)
            cuts = np.flatnonzero(np.diff(places >> piece_bits)) + 1
            inside = (places & ((1 << piece_bits) - 1)).astype("<u4")
            pieces = [x for x in zip(*(np.split(a, cuts) for a in (places, inside, times))) if len(x[0])]
            yield pd.DataFrame(
                {
                    "piece": [int(p[0]) >> piece_bits for p, _, _ in pieces],
                    "once": [x.tobytes() for _, x, _ in pieces],
                    "again": [x[n > 1].tobytes() for _, x, n in pieces],
                }
            )

    def put_together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def finished() -> pd.DataFrame:
            return pd.DataFrame({"piece": [piece], "bits": [zlib.compress(np.packbits(twice), 1)]})

        piece = once = twice = None
        for batch in batches:
            for number, first, again in zip(batch["piece"].tolist(), batch["once"], batch["again"]):
                if number != piece:
                    if piece is not None:
                        yield finished()
                    piece = number
                    once, twice = np.zeros((2, 1 << piece_bits), dtype=bool)
                places = np.frombuffer(first, dtype="<u4")
                twice[places[once[places]]] = True
                twice[np.frombuffer(again, dtype="<u4")] = True
                once[places] = True
        if piece is not None:
            yield finished()

    pieces = (
        docs.select("text")
        .mapInPandas(set_bits, "piece int, once binary, again binary")
        .repartition("piece")
        .sortWithinPartitions("piece")
        .mapInPandas(put_together, "piece int, bits binary")
    )
    whole = np.zeros((1 << (filter_bits - piece_bits), (1 << piece_bits) // 8), dtype=np.uint8)
    for row in pieces.toLocalIterator():
        whole[row.piece] = np.frombuffer(zlib.decompress(row.bits), dtype=np.uint8)
    return whole.ravel()


def suspected_lines(docs: DataFrame, min_length: int, filter_bits: int) -> DataFrame:
    """Lines that the second filter holds, once for each document.

    Returns doc_id and digest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, min_length, filter_bits))

    @F.pandas_udf("array<binary>")
    def suspects(texts: pd.Series) -> pd.Series:
        bits, found = shared.value, []
        for text in texts:
            lines = list({*line_digests(text, min_length)} - {None})
            places = bit_places(lines, filter_bits)
            held = ((bits[places >> 3] >> (7 - (places & 7))) & 1).all(axis=1)
            found.append([lines[i] for i in np.flatnonzero(held)])
        return pd.Series(found, dtype=object)

    return docs.select("doc_id", F.explode(suspects("text")).alias("digest"))


def without_lines(text: Column, digests: Column, min_length: int) -> Column:
    """A struct of the text without the lines of the given digests, n_lines (before)
    and n_dropped."""

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def drop(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, out in zip(texts, dropped):
            lines = (text or "").split("\n")
            kept = lines
            if out is not None:
                out = {*out}
                kept = [x for x, d in zip(lines, line_digests(text, min_length)) if d not in out]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return drop(text, digests)


def drop_shared_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Drop lines that at least ``min_documents`` documents hold, but for the
    document with the largest doc_id.

    Lines are equal if they are without white space at both ends and with A-Z in
    lower case; those with fewer than ``min_length`` characters then always stay.
    A document that holds such a line several times loses or keeps all of them.

    Returns doc_id, text (the lines that stay), n_lines (before) and n_dropped.
    Null texts count as one empty line. Rows that share a doc_id count as one
    document, as do those without one, which never keep a shared line. Other
    columns are ignored; an empty table gives an empty result.
    """
    suspects = stored(suspected_lines(docs, min_length, filter_bits))
    # Spread over documents first, so that a line found everywhere is counted by all tasks.
    shared = (
        suspects.distinct()
        .groupBy("digest")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keep_id"))
        .filter(F.col("documents") >= min_documents)
        .select("digest", "keep_id")
    )
    losses = stored(
        suspects.join(stored(shared), "digest")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .groupBy(F.col("doc_id").alias("loser"))
        .agg(F.collect_set("digest").alias("digests"))
    )
    # Texts are moved once, the same way for every size of the corpus.
    joined = docs.select("doc_id", "text").join(
        losses.hint("merge"), F.col("doc_id").eqNullSafe(F.col("loser")), "left"
    )
    cleaned = joined.select("doc_id", without_lines(F.col("text"), F.col("digests"), min_length).alias("r"))
    return cleaned.select("doc_id", "r.*")
