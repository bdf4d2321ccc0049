"""Find benchmark items inside documents, with up to a twentieth of their bytes edited.

The CGK embedding walks along a string and repeats or skips each character as a shared random table
says; strings a few edits apart mostly agree in the result, place by place.  Sampling some places many times
gives hash keys under which an item and an edited copy of it meet.  Every meeting is then verified by its
exact edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 8
#: Characters searched together.
CHUNK = 4_000_000
#: Scripts written without spaces, where a copy may begin at any character.
UNSPACED = "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tibetan Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese".split()
OTHER, SPACED_LETTER, UNSPACED_LETTER = 0, 1, 2
FOUND = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"


def grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number."""
    wide = data.astype(np.uint64)
    for k in (1, 2, 4):
        wide = wide[:-k] | wide[k:] << np.uint64(8 * k)
    return wide


def slots(data: np.ndarray) -> np.ndarray:
    """Hash of each gram below 2**22."""
    return (grams(data) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


def character_kinds() -> np.ndarray:
    """Kind of each code point; the planes above hold no letters."""
    every = "".join(map(chr, range(0x40000)))
    kinds = np.zeros(len(every), np.uint8)
    scripts = "".join(rf"\p{{Script={name}}}" for name in UNSPACED)
    for kind, pattern in ((SPACED_LETTER, r"[\p{L}\p{N}]+"), (UNSPACED_LETTER, rf"[{scripts}ーｰ]+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def word_starts(text: str, kinds: np.ndarray) -> np.ndarray:
    """The bytes at which a word of ``text`` may begin: after anything but a letter or digit, or next to an unspaced letter."""
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = kinds.take(code, mode="clip")
    begin = code > 32
    begin[1:] &= (kind[:-1] != SPACED_LETTER) | (kind[1:] == UNSPACED_LETTER)
    return np.flatnonzero((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)[begin]


def edit_distance(item: bytes, text: bytes, most: int) -> tuple[int, int]:
    """Least edits between ``item`` and a beginning of ``text``, and the length of that beginning.

    The columns of the distance table are kept as bits: where it rises and where it falls by one.  Once the
    first half has over ``most`` edits the rest isn't read.
    """
    half = len(item) // 2
    if len(item) > 64 and edit_distance(item[:half], text[: half + most], most)[0] > most:
        return len(item), 0
    where: dict[int, int] = defaultdict(int)
    for i, b in enumerate(item):
        where[b] |= 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, score = every, 0, len(item)
    best = (score, 0)
    for j, b in enumerate(text, 1):
        equal = where.get(b, 0)
        down = equal | falls
        across = (((equal & rises) + rises) ^ rises) | equal
        up, low = falls | ~(across | rises), rises & across
        score += bool(up & last) - bool(low & last)
        up, low = (up << 1) | 1, low << 1
        rises, falls = (low | ~(down | up)) & every, up & down & every
        best = min(best, (score, j))
    return best


class ItemIndex:
    """Items by size class, each class with its embedding tables and hash keys.

    Classes are a quarter apart.  The leading window of a class's least size is embedded in ``walks``
    independent ways, and ``samples`` times six places of each are taken as a key.  Items under 16 bytes allow no edit and
    are looked up by their bytes.
    """

    def __init__(self, items: list[tuple[int, str]], share: float = 0.05, walks: int = 4, samples: int = 40, seed: int = 11):
        self.share = share
        self.items = [(i, t.strip().lower().encode()) for i, t in items]
        self.items = [(i, t) for i, t in self.items if t]
        self.present = np.zeros(1 << 22, bool)
        self.kinds = character_kinds()
        rng = np.random.default_rng(seed)
        classes, short = defaultdict(list), defaultdict(lambda: defaultdict(list))
        for k, (_, text) in enumerate(self.items):
            if len(text) < 2 * GRAM:
                short[min(len(text), GRAM)][int.from_bytes(text[:GRAM], "little")].append(k)
                continue
            self.present[slots(np.frombuffer(text, np.uint8))] = True
            classes[int(np.log(len(text)) / np.log(1.25))].append(k)
        #: Size, sorted first bytes as numbers, and the items that begin with them.
        self.short = [(size, np.array(sorted(heads), np.uint64), dict(heads)) for size, heads in short.items()]
        self.classes = []
        for members in classes.values():
            sizes = [len(self.items[k][1]) for k in members]
            low, high = min(sizes), max(sizes)
            tables = rng.integers(0, 2, (walks, 2 * low, 256), dtype=np.uint8)
            places = rng.integers(0, 2 * low, (walks, samples, 6))
            text = b"".join(self.items[k][1] + bytes(2 * high) for k in members)
            starts = np.cumsum([0] + [s + 2 * high for s in sizes[:-1]])
            keys = defaultdict(list)
            for row, key in self.matches(np.frombuffer(text, np.uint8), starts, tables, places, None):
                keys[key].append(members[row])
            known = [[np.unique([k[2] for k in keys if k[:2] == (w, s)]).astype(np.uint64) for s in range(samples)] for w in range(walks)]
            # Edits break up to GRAM grams each; the rest of an item's grams must occur in its window.
            least = max(1, min(size - GRAM + 1 - GRAM * int(size * share) for size in sizes))
            self.classes.append((least, int(high * (1 + share)) + 1, tables, places, known, dict(keys)))

    @staticmethod
    def matches(data: np.ndarray, starts: np.ndarray, tables: np.ndarray, places: np.ndarray, known: list | None) -> Iterator[tuple[int, tuple]]:
        """(window number, hash key) of each window and sample whose key is ``known`` (None: of all).

        ``data`` must reach past the end of every walk.
        """
        for walk, (table, samples) in enumerate(zip(tables, places)):
            at, out = starts.copy(), np.empty((len(table), len(starts)), np.uint8)
            for step, moves in enumerate(table):
                data.take(at, out=out[step])
                at += moves.take(out[step])
            for sample, chosen in enumerate(samples):
                key = np.zeros(len(starts), np.uint64)
                for place in chosen:
                    key = key << np.uint64(8) | out[place]
                rows = range(len(key))
                if known is not None:
                    own = known[walk][sample]
                    rows = np.flatnonzero(own.take(np.searchsorted(own, key), mode="clip") == key).tolist()
                for row in rows:
                    yield row, (walk, sample, int(key[row]))

    def find(self, texts: list[str | None]) -> list[list[tuple[int, int, int, int]]]:
        """For each text, (item, first byte, end, edits) of the best copy of each item in it."""
        lowered = [(t or "").lower() for t in texts]
        raws = [t.encode() for t in lowered]
        found: list[dict] = [{} for _ in raws]
        stops = np.cumsum([len(r) for r in raws])
        if not self.items or not len(stops) or not stops[-1]:
            return [[] for _ in raws]
        longest = max((span for _, span, *_ in self.classes), default=GRAM)
        data = np.frombuffer(b"".join([*raws, bytes(4 * longest)]), np.uint8)
        seen = np.concatenate([[0], np.cumsum(self.present[slots(data)], dtype=np.int32)])
        begin = np.zeros(len(data), bool)
        begin[word_starts("".join(lowered), self.kinds)] = True
        begin[np.concatenate([[0], stops[:-1]])] = True
        begins = np.flatnonzero(begin[: stops[-1]])
        for size, known, heads in self.short:
            head = grams(data)[begins] & np.uint64((1 << 8 * size) - 1)
            rows = np.flatnonzero(known.take(np.searchsorted(known, head), mode="clip") == head)
            for at, key in zip(begins[rows].tolist(), head[rows].tolist()):
                doc = int(np.searchsorted(stops, at, "right"))
                start = at - int(stops[doc]) + len(raws[doc])
                for k in heads[key]:
                    self.verify(raws[doc], start, k, found[doc])
        for least, span, tables, places, known, keys in self.classes:
            likely = begins[seen[begins + span] - seen[begins] >= least]
            for some in np.array_split(likely, len(likely) // 16384 + 1):
                pairs = {(int(some[row]), k) for row, key in self.matches(data, some, tables, places, known) for k in keys[key]}
                for at, k in sorted(pairs):
                    doc = int(np.searchsorted(stops, at, "right"))
                    start = at - int(stops[doc]) + len(raws[doc])
                    self.verify(raws[doc], start, k, found[doc])
        return [[(item, start, end, edits) for item, (edits, start, end) in sorted(f.items())] for f in found]

    def verify(self, raw: bytes, start: int, k: int, best: dict[int, tuple[int, int, int]]) -> None:
        item, wanted = self.items[k]
        most = int(len(wanted) * self.share)
        edits, size = 0, len(wanted)
        if item in best and best[item][0] == 0:
            return
        if not raw.startswith(wanted, start):
            edits, size = edit_distance(wanted, raw[start : start + len(wanted) + most], most)
        if edits <= most and (edits, start) < best.get(item, (len(raw), 0)):
            best[item] = (edits, start, start + size)


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.05) -> Column:
    """The benchmark items that column ``text`` of ``docs`` contains, best copy of each.

    ``items`` (``item_id``, ``text``) is the fixed query set, a benchmark suite of up to some hundred
    thousand items; its index goes to every executor.  A copy begins at a word and differs from the whole item in at most
    ``share`` of its bytes, letter case aside.  ``start`` and ``end`` count UTF-8 bytes
    of the lower-cased text.  Whole documents
    are searched; windows that lack the grams any such copy must keep are passed over.  Null and empty texts
    contain nothing.
    """
    rows = items.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text").distinct()
    index = ItemIndex(sorted(map(tuple, rows.collect())), share)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("item_id", "start", "end", "edits")
        for texts in batches:
            sizes = texts.str.len().fillna(0).cumsum() // CHUNK
            found = [hits for _, part in texts.groupby(sizes) for hits in shared.value.find(list(part))]
            yield pd.Series([[dict(zip(names, hit)) for hit in hits] for hits in found], dtype=object)

    return search(F.col("text"))
