"""Count the byte-pair tokens of whole texts without producing token ids.

A word starts as a linked list of bytes.  A heap holds the rank of every adjacent pair that can
merge; the lowest is merged again and again.  The count is the number of bytes less the merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's authors split a text before merging: contractions, words, numbers, signs, space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the code points from 256
    on, in order.
    """
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class TokenCounter(dict):
    """Maps a word to its number of tokens and remembers up to ``room`` short words."""

    def __init__(self, path: str, room: int = 500_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        self.bytes = [ids[c] for c in byte_characters()]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        added = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.added = regex.compile("|".join(sorted(added, key=len, reverse=True)) or r"(?!)")
        self.split = regex.compile(SPLIT)
        self.room = room

    def __reduce__(self):
        return _restored, (self.__dict__,)

    def __missing__(self, word: str) -> int:
        count = self.merged_length([self.bytes[b] for b in word.encode("utf-8")])
        if len(word) <= 64:
            if len(self) >= self.room:
                self.clear()
            self[word] = count
        return count

    def merged_length(self, symbols: list[int]) -> int:
        size = count = len(symbols)
        after, before = [*range(1, size), -1], [-1, *range(size - 1)]
        merges = self.merges
        heap = [(*merges[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in merges]
        heapq.heapify(heap)
        while heap:
            _, merged, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (symbols[i], symbols[j]) != pair:
                continue  # one of the two has been merged with another neighbour
            symbols[i], symbols[j] = merged, -1
            count -= 1
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                if (right := (merged, symbols[k])) in merges:
                    heapq.heappush(heap, (*merges[right], i, right))
            h = before[i]
            if h >= 0 and (left := (symbols[h], merged)) in merges:
                heapq.heappush(heap, (*merges[left], h, left))
        return count

    def count(self, text: str) -> int:
        """Tokens of ``text``; an added token's string inside it counts as that one token."""
        total, start = 0, 0
        for special in self.added.finditer(text):
            total += 1 + sum(map(self.__getitem__, self.split.findall(text, start, special.start())))
            start = special.end()
        return total + sum(map(self.__getitem__, self.split.findall(text[start:] if start else text)))


def _restored(state: dict) -> TokenCounter:
    counter = TokenCounter.__new__(TokenCounter)
    counter.__dict__.update(state)
    return counter


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Number of tokens of ``text`` under the byte-level vocabulary file at path ``vocabulary``.

    Null and empty texts have 0 tokens.  The driver reads the file, whose size is fixed, and
    sends it to the executors once.
    """
    shared = spark.sparkContext.broadcast(TokenCounter(vocabulary))

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = shared.value
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)
