"""Alignment of two tokenizers: which of their tokens cover the same bytes.

A text is cut wherever a token of each ends at the same byte. The tokens between
two cuts form a group, and all pairs of a token of one tokenizer with a token of
the other in a group are linked. Pairs of ids linked in many documents show which
tokens of two vocabularies mean the same.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demografia.llm.byte_bpe import SPLIT
from demografia.session import stored

# Different pairs that the documents of one block hold together, about, and links
# that are written out at a time.
BLOCK_PAIRS = 1 << 20
LINKS_AT_ONCE = 1 << 20


@dataclass
class Vocabularies:
    """Contents of the files of both tokenizers (about two megabytes), sent along
    with the functions: a byte-level BPE vocabulary as JSON, whose ids follow the
    order of its merges, and a SentencePiece model."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def read(cls, byte_level_file: str, piece_file: str) -> Vocabularies:
        with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:
            return cls(a.read(), b.read())


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, 256 and up for the rest.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    """Bytes of a SentencePiece token: ``<0x41>`` is one byte, U+2581 a space."""
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode("utf-8")


class TokenPair:
    """Both tokenizers, with the bytes of all their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        byte = byte_of_character()
        ids = json.loads(byte_level)["model"]["vocab"]
        ranks = {bytes(map(byte.__getitem__, token)): number for token, number in ids.items()}
        self.a = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.bytes_a[number] = token
        size = self.b.get_piece_size()
        self.bytes_b = [piece_bytes(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(size)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        # Every id as it is written before another id of its group, then as the last.
        ids_a, ids_b = range(len(self.bytes_a)), range(size)
        written = [b"%d," % i for i in ids_a] + [b"%d|" % i for i in ids_a]
        written += [b"%d," % i for i in ids_b] + [b"%d;" % i for i in ids_b]
        self.written = np.array(written, dtype=object)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of " " + text by both. None for a text that is null or empty, or whose
        bytes one of them doesn't give back."""
        nothing = np.empty(0, dtype=np.int64)
        if not text:
            return nothing, nothing
        whole = b" " + text.encode("utf-8")
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        exact = all(
            b"".join(map(tokens.__getitem__, ids)) == whole for tokens, ids in ((self.bytes_a, a), (self.bytes_b, b))
        )
        return (np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)) if exact else (nothing, nothing)

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of tokens of a and of b up to the end of each group."""
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        if not len(a):
            return ends_a, ends_b
        # Both end with the text, so no end lies beyond.
        cut_a, cut_b = np.zeros(ends_a[-1] + 1, dtype=bool), np.zeros(ends_a[-1] + 1, dtype=bool)
        cut_a[ends_a] = cut_b[ends_b] = True
        return np.flatnonzero(cut_b[ends_a]) + 1, np.flatnonzero(cut_a[ends_b]) + 1

    def written_groups(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> bytes:
        """Groups as text, like ``5,17|8;3|4,9``: ids of a, then of b, in order."""
        forms = np.empty(len(a) + len(b), dtype=np.int64)
        forms_a, forms_b = a.copy(), b + 2 * len(self.bytes_a)
        forms_a[cuts_a - 1] += len(self.bytes_a)
        forms_b[cuts_b - 1] += len(self.bytes_b)
        # Tokens of a follow those of b of all earlier groups, and the reverse.
        sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
        forms[np.arange(len(a)) + np.repeat(cuts_b - sizes_b, sizes_a)] = forms_a
        forms[np.arange(len(b)) + np.repeat(cuts_a, sizes_b)] = forms_b
        return b"".join(self.written[forms].tolist())[:-1]


@lru_cache(2)
def token_pair(byte_level: bytes, pieces: bytes) -> TokenPair:
    """Both tokenizers, loaded once per worker process."""
    return TokenPair(byte_level, pieces)


def linked_pairs(
    a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs of linked ids (a * 2^32 + b), ascending, and links of each."""
    ids_a, ids_b = np.asarray(a, dtype=np.int64) << 32, np.asarray(b, dtype=np.int64)
    cuts_a, cuts_b = np.asarray(cuts_a, dtype=np.int64), np.asarray(cuts_b, dtype=np.int64)
    sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    # For each token of a: how many tokens of b it is linked with, and the first.
    partners = np.repeat(sizes_b, sizes_a)
    first = np.repeat(cuts_b - sizes_b, sizes_a)
    links = np.cumsum(partners)
    found, start = [], 0
    while start < len(a):
        done = links[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(links, done + LINKS_AT_ONCE, "right")))
        part = partners[start:end]
        inside = np.arange(part.sum()) - np.repeat(np.cumsum(part) - part, part)
        pairs = np.repeat(ids_a[start:end], part) + ids_b[np.repeat(first[start:end], part) + inside]
        found.append(np.unique(pairs, return_counts=True))
        start = end
    if len(found) == 1:
        return found[0]
    if not found:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    pairs, places = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    return pairs, np.bincount(places, np.concatenate([n for _, n in found])).astype(np.int64)


def aligned_groups(text: Column, vocabularies: Vocabularies) -> Column:
    """The groups of a text as ``TokenPair.written_groups`` gives them; '' without tokens."""

    @F.pandas_udf("string")
    def align(texts: pd.Series) -> pd.Series:
        pair = token_pair(vocabularies.byte_level, vocabularies.pieces)
        tokens = map(pair.encode, texts)
        written = [pair.written_groups(a, b, *pair.groups(a, b)) for a, b in tokens]
        return pd.Series([x.decode() for x in written], dtype=object)

    return align(text)


ALIGNED = (
    "block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "places binary, links binary, pairs array<long>, holders array<int>"
)


def aligned_blocks(text: Column, vocabularies: Vocabularies) -> Column:
    """Align texts, and count the documents of linked pairs block by block.

    A block is a number of texts that follow each other. Its first row also has
    ``pairs``, all different pairs in it, and ``holders``, the texts that hold
    each. The other rows name their pairs by ``places`` in that list.
    """

    def block_rows(number: int, texts: list[tuple]) -> pd.DataFrame:
        sizes = [len(pairs) for *_, pairs, _ in texts]
        pairs, places, holders = np.unique(
            np.concatenate([pairs for *_, pairs, _ in texts]), return_inverse=True, return_counts=True
        )
        places = np.split(places.astype("<u4"), np.cumsum(sizes)[:-1])
        rows = [
            (number, *counts, own.tobytes(), links.astype("<u4").tobytes(), None, None)
            for (*counts, _, links), own in zip(texts, places)
        ]
        rows[0] = (*rows[0][:-2], pairs, holders.astype(np.int32))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in ALIGNED.split(", ")])

    @F.pandas_udf(ALIGNED)
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pair = token_pair(vocabularies.byte_level, vocabularies.pieces)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            done, texts, held = [], [], 0
            for text in batch:
                a, b = pair.encode(text)
                cuts = pair.groups(a, b)
                pairs, links = linked_pairs(a, b, *cuts)
                groups = hashlib.sha256(pair.written_groups(a, b, *cuts)).hexdigest() if len(a) else ""
                texts.append((len(a), len(b), len(cuts[0]), int(links.sum()), groups, pairs, links))
                held += len(pairs)
                if held >= BLOCK_PAIRS:
                    done.append(block_rows(number := number + 1, texts))
                    texts, held = [], 0
            if texts:
                done.append(block_rows(number := number + 1, texts))
            yield pd.concat(done) if done else pd.DataFrame(columns=[f.split()[0] for f in ALIGNED.split(", ")])

    return align(text)


def link_counts(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Align both tokenizers on every text and weigh the links by the whole corpus.

    A pair of ids counts the documents that hold it linked. Returns doc_id, n_a and
    n_b (tokens), n_groups, n_links, n_best (links whose pair has the highest count
    of all pairs of its first id, ties included), count_sum (the counts of all
    links) and groups_sha256, the digest of ``aligned_groups``.

    Texts that are null or empty, or whose bytes a tokenizer doesn't give back, have
    no tokens: all numbers are 0 and groups_sha256 is ''. Repeated rows count as
    documents of their own; other columns are ignored; an empty table gives an
    empty result.

    Counts are summed up in blocks of documents before they are shuffled, and each
    block gets those of its own pairs back, so that a pair found in every document
    is one row a block.
    """
    aligned = stored(docs.select("doc_id", aligned_blocks(F.col("text"), vocabularies).alias("r")).select("doc_id", "r.*"))
    held = aligned.filter("pairs is not null").select(
        "block", F.explode(F.arrays_zip("pairs", "holders")).alias("p")
    ).select("block", "p.*")
    # One row for each partner of an id: no more than the second vocabulary has.
    partners = Window.partitionBy(F.shiftright("pairs", 32))
    counts = (
        held.groupBy("pairs")
        .agg(F.sum("holders").alias("count"))
        .withColumn("best", F.col("count") == F.max("count").over(partners))
    )

    def weigh(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("pairs")
        count, best = known["count"].to_numpy(np.int64), known["best"].to_numpy(np.int64)
        sums = []
        for places, links in zip(rows["places"], rows["links"]):
            places, links = np.frombuffer(places, dtype="<u4"), np.frombuffer(links, dtype="<u4").astype(np.int64)
            sums.append((int(best[places] @ links), int(count[places] @ links)))
        return rows[COUNTED].assign(n_best=[x for x, _ in sums], count_sum=[y for _, y in sums])

    texts = aligned.select(*COUNTED, "block", "places", "links")
    own = held.join(counts, "pairs").select(F.col("block").alias("owner"), "pairs", "count", "best")
    weighed = (
        texts.groupBy("block")
        .cogroup(own.groupBy("owner"))
        .applyInPandas(weigh, RESULT)
    )
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


COUNTED = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "n_best long, count_sum long"
)
