"""Byte-level BPE encoding and decoding with a given vocabulary."""

from __future__ import annotations

import base64
import hashlib
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pieces of a text that are encoded separately.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Pieces whose ids a worker remembers (the first ones it meets, so the frequent
# ones are among them), and the longest of them.
KNOWN_PIECES = 200_000
KNOWN_LENGTH = 40


class ByteBpe(dict):
    """Token ids of text pieces, as packed little-endian 32-bit integers.

    A dict from piece to ids that encodes a piece when it is first asked for.

    ``ranks`` is the text of a rank file: a base64 token and its id per line.
    Merging pairs by rank gives the one sequence of tokens in which all
    neighbours are compatible, meaning that merging the two alone would give
    the same two. Often the longest token at each place already gives it. Else
    a piece is encoded from left to right by the longest token that fits the
    one before, going back where none does. A position that was
    left once is never right, so every position is tried once.
    """

    def __init__(self, ranks: bytes) -> None:
        self.ids = {
            base64.b64decode(token): int(number)
            for token, number in (line.split() for line in ranks.splitlines() if line.strip())
        }
        self.tokens = [b""] * (max(self.ids.values()) + 1)
        self.automaton = ahocorasick.Automaton()
        for token, number in self.ids.items():
            self.tokens[number] = token
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, number))
        self.automaton.make_automaton()
        self.sizes = [len(token) for token in self.tokens]
        self.split = regex.compile(SPLIT)
        self.fits = lru_cache(1 << 18)(self._fits)
        self.shorter = cache(self._shorter)

    def merge(self, data: bytes) -> list[int]:
        """Ids by merging the pair of lowest rank, leftmost first, again and again."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            pairs = (self.ids.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:]))
            rank, at = min((r, i) for i, r in enumerate(pairs))
            if rank == len(self.tokens):
                break
            parts[at : at + 2] = [self.tokens[rank]]
        return [self.ids[part] for part in parts]

    def _fits(self, left: int, right: int) -> bool:
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def _shorter(self, token: int) -> int | None:
        """The longest other token that the token starts with."""
        data = self.tokens[token]
        starts = (self.ids.get(data[:n]) for n in range(len(data) - 1, 0, -1))
        return next((x for x in starts if x is not None), None)

    def encode_piece(self, data: bytes) -> list[int]:
        if data in self.ids:
            return [self.ids[data]]
        text = data.decode("latin-1")
        path = [token for _, (_, token) in self.automaton.iter_long(text)]
        if all(map(self.fits, path, path[1:])):
            return path
        longest: list[int | None] = [None] * (len(data) + 1)
        for end, (back, token) in self.automaton.iter(text):
            longest[end - back] = token
        path, sizes, fits = [], self.sizes, self.fits
        left = bytearray(len(data) + 1)
        at, token = 0, longest[0]
        while at < len(data):
            while token is not None:
                end = at + sizes[token]
                if not left[end] and (not path or fits(path[-1], token)):
                    break
                token = self.shorter(token)
            if token is None:
                left[at] = 1
                token = path.pop()
                at -= sizes[token]
                token = self.shorter(token)
            else:
                path.append(token)
                at = end
                token = longest[at]
        return path

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode_piece(piece.encode("utf-8")), dtype="<u4").tobytes()
        if len(piece) <= KNOWN_LENGTH and len(self) < KNOWN_PIECES:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(2)
def vocabulary(ranks: bytes) -> ByteBpe:
    """The encoder of a rank file, built once per worker process."""
    return ByteBpe(ranks)


def read_ranks(path: str) -> bytes:
    """Contents of a rank file (under a megabyte), sent along with the functions."""
    with open(path, "rb") as file:
        return file.read()


def encoded(text: Column, ranks: bytes) -> Column:
    """Token ids of a text as packed little-endian 32-bit integers.

    No special tokens are recognised; their names are ordinary text. A null
    text counts as empty and has no ids.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        bpe = vocabulary(ranks)
        return pd.Series([bpe.encode(x or "") for x in texts], dtype=object)

    return encode(text)


def decoded(ids: Column, ranks: bytes) -> Column:
    """UTF-8 bytes of the text that the packed ids stand for; none for null ids."""

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        bpe = vocabulary(ranks)
        return pd.Series([bpe.decode(x or b"") for x in packed], dtype=object)

    return decode(ids)


def encoded_and_verified(text: Column, ranks: bytes) -> Column:
    """A struct of ids, as by ``encoded``, and decoded_sha256, the hex digest of
    what they decode to.

    Does both in one worker process, and encodes once. Decoding the result of
    ``encoded`` in the same query would encode again or hold two workers a task.
    """

    @F.pandas_udf("ids binary, decoded_sha256 string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        bpe = vocabulary(ranks)
        ids = [bpe.encode(x or "") for x in texts]
        proofs = [hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids]
        return pd.DataFrame({"ids": ids, "decoded_sha256": proofs}, dtype=object)

    return encode(text)
