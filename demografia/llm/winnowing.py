"""Document fingerprints by winnowing.

All k-grams of a text are hashed, and of every window of consecutive hashes
the smallest is kept. Two texts that share a passage of at least
``GRAM + WINDOW - 1`` characters therefore keep a common hash from it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demografia.session import stored

# Characters of a hashed k-gram (a power of two) and hashes of a window.
GRAM = 32
WINDOW = 64

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)

COLUMNS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def gram_hashes(text: str) -> np.ndarray:
    """A 32-bit hash of every k-gram, of the whole text if it is shorter.

    The hash is a polynomial in the characters. Those of two neighbouring
    grams give that of the gram twice as long, so a gram costs log2(k) steps.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    hashes = codes.astype(np.uint64) + np.uint64(1)
    if 0 < len(codes) < GRAM:
        hashes = np.r_[hashes, np.zeros(GRAM - len(codes), dtype=np.uint64)]
    length = 1
    while length < GRAM and len(hashes):
        power = np.uint64(pow(BASE, length, 1 << 64))
        hashes = hashes[:-length] * power + hashes[length:]
        length *= 2
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes >> np.uint64(32)


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes kept from a text and their positions, in order of position.

    Of equal smallest hashes in a window the rightmost is kept. A text with
    fewer hashes than a window keeps its smallest; an empty one keeps none.
    """
    hashes = gram_hashes(text)
    if not len(hashes):
        return np.empty(0, dtype=np.uint32), np.empty(0, dtype=np.int64)
    # The position, counted from the right, decides between equal hashes.
    last = np.uint64(0xFFFFFFFF)
    least = (hashes << np.uint64(32)) | (last - np.arange(len(hashes), dtype=np.uint64))
    width, window = 1, min(WINDOW, len(hashes))
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    kept = least[np.r_[True, least[1:] != least[:-1]]]
    return (kept >> np.uint64(32)).astype(np.uint32), (last - (kept & last)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common hashes in all hashes of two sets; 1 if both are empty."""
    if not len(a) and not len(b):
        return 1.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def hash_set(text: str) -> np.ndarray:
    return np.unique(winnow(text)[0])


def as_hex(hashes: np.ndarray) -> str:
    """Eight hex digits a hash, in ascending order."""
    return hashes.astype(">u4").tobytes().hex()


def half_replaced(text: str, following: str) -> str:
    """The text with its last half replaced by the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compared(doc_id: int, text: str, own: np.ndarray, following: str, other: np.ndarray) -> tuple:
    edited = half_replaced(text, following)
    changed = hash_set(edited)
    return (
        doc_id,
        len(text),
        hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        as_hex(own),
        as_hex(changed),
        likeness(own, changed),
        likeness(own, other),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Kept hashes of every document with their positions in the text.

    Returns doc_id, hashes (array of longs) and positions (array of longs). A
    null text counts as empty and has empty arrays.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [winnow(text or "") for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "hashes": [h.astype(np.int64) for h, _ in kept],
                    "positions": [p for _, p in kept],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(
        rows, "doc_id long, hashes array<long>, positions array<long>"
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Compare every document with an edited version and with the next one.

    The edited text has its last half replaced by the start of the next
    document, in ascending order of doc_id; the first follows the last. Returns
    doc_id, n_chars, edited_sha256, the fingerprints of both texts (the kept
    hashes, eight hex digits each) and near_edited and near_next, the share of
    common hashes. This measures how fingerprints react to edits.

    Texts are moved once, into sorted partitions, where each document meets the
    next. Only the last document of a partition meets the first of another in a
    second step, over two rows a partition. Null texts count as empty; repeated
    ids are ordered by a hash of the text; other columns are ignored; an empty
    table gives an empty result; a lone document follows itself.
    """

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows of all documents but the last, and the texts at both ends."""
        before, found, first = None, [], True
        columns = [c.split()[0] for c in COLUMNS.split(", ")] + ["place", "text"]
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                own = hash_set(text)
                if before is not None:
                    found.append((*compared(*before, text, own), None, None))
                before = (doc_id, text, own)
                if first:
                    found.append((doc_id, *[None] * 6, "first", text))
                    first = False
            yield pd.DataFrame(found, columns=columns)
            found = []
        if before is not None:
            found.append((before[0], *[None] * 6, "last", before[1]))
            yield pd.DataFrame(found, columns=columns)

    @F.pandas_udf(COLUMNS)
    def meet_ends(ids: pd.Series, texts: pd.Series, following: pd.Series) -> pd.DataFrame:
        rows = [
            compared(i, a, hash_set(a), b, hash_set(b))
            for i, a, b in zip(ids.tolist(), texts, following)
        ]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")])

    text = F.coalesce("text", F.lit(""))
    order = ["doc_id", "tie"]
    met = stored(
        docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("tie"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
        .mapInPandas(meet, f"{COLUMNS}, place string, text string")
    )
    by_id = Window.orderBy("doc_id", F.xxhash64("text"), "place")
    ends = met.filter("place is not null").select(
        "doc_id",
        "text",
        "place",
        F.coalesce(
            F.lead("text").over(by_id),
            F.first("text").over(by_id.rowsBetween(Window.unboundedPreceding, 0)),
        ).alias("following"),
    )
    joined = ends.filter("place = 'last'").select(
        meet_ends("doc_id", "text", "following").alias("row")
    )
    return met.filter("place is null").drop("place", "text").union(joined.select("row.*"))
