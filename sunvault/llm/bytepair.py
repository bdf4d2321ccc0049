"""Encode whole texts as byte-pair token ids, and decode ids to the exact bytes.

A piece of text starts as a linked list of bytes.  Every rank has a bucket with the places where two neighbours would merge at that
rank, and a bitmap in two levels marks the buckets in use, so that the next rank is the lowest set bit.  Places whose neighbours
have changed since are skipped when they come up.  Work grows with the length of a piece, also if it is one run of a million letters.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The pattern that the vocabulary's authors split a text with before merging: contractions, words, numbers, signs, space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Ranks that one word of the lower bitmap level stands for.
SPAN = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the pair with the lowest rank merges first, of equal ones the leftmost."""
    size = len(piece)
    after, before = [*range(1, size + 1), size], [*range(-1, size)]
    due = [-1] * (size + 1)  # the rank at which a part merges with its right neighbour
    buckets: dict[int, list[int]] = {}
    low: dict[int, int] = {}
    high = 0
    fresh = range(size - 1)
    while True:
        for i in fresh:
            rank = due[i] = ranks.get(piece[i : after[after[i]]], -1) if after[i] < size else -1
            if rank < 0:
                continue
            if rank in buckets:
                heapq.heappush(buckets[rank], i)
            else:
                buckets[rank] = [i]
                word = rank // SPAN
                low[word] = low.get(word, 0) | 1 << rank % SPAN
                high |= 1 << word
        fresh = ()
        if not high:
            break
        word = (high & -high).bit_length() - 1
        bits = low[word]
        rank = word * SPAN + (bits & -bits).bit_length() - 1
        i = heapq.heappop(buckets[rank])
        if not buckets[rank]:
            del buckets[rank]
            low[word] = bits = bits & bits - 1
            if not bits:
                high &= high - 1
        if due[i] == rank:
            j = after[i]
            due[j] = -1
            after[i] = k = after[j]
            before[k] = i
            fresh = (before[i], i) if i else (i,)
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class Encoder(dict):
    """Maps a piece to its packed token ids and remembers up to ``room`` short pieces, for all tasks of a worker."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT, room: int = 500_000):
        self.ranks, self.split, self.room = ranks, regex.compile(pattern), room

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode("utf-8")
        rank = self.ranks.get(raw)
        packed = pack([rank] if rank is not None else merge(raw, self.ranks))
        if len(piece) <= 64:
            if len(self) >= self.room:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split.findall(text)))


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return b"".join([i.to_bytes(4, "little") for i in ids])


def unpack(packed: bytes) -> array:
    ids = array("I", packed)
    if array("I", [1]).tobytes() != pack([1]):
        ids.byteswap()
    return ids


def encode(spark: SparkSession, text: Column, vocabulary: str, pattern: str = SPLIT) -> Column:
    """Token ids of ``text``, packed as little-endian unsigned 32-bit integers in one binary value.

    ``vocabulary`` is the path of a file of ranks that holds all 256 bytes.  The driver reads it, whose size is fixed, and sends it to
    the executors once.  Null and empty texts have no tokens.  Strings of special tokens are ordinary text.
    """
    shared = spark.sparkContext.broadcast(Encoder(read_ranks(vocabulary), pattern))

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared.value
        for texts in batches:
            yield pd.Series([encoder.encode(t) if t else b"" for t in texts], dtype=object)

    return encoded(text)


def decode(spark: SparkSession, packed: Column, vocabulary: str) -> Column:
    """The bytes that packed token ids stand for; null gives no bytes.  An id outside the vocabulary is an error."""
    shared = spark.sparkContext.broadcast({rank: token for token, rank in read_ranks(vocabulary).items()})

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = shared.value
        for rows in batches:
            yield pd.Series([b"".join(map(tokens.__getitem__, unpack(r))) if r else b"" for r in rows], dtype=object)

    return decoded(packed)
