"""Remove byte strings that occur earlier in the corpus, by a depth-limited radix sort.

Suffixes are compared through ``DEPTH`` bytes only, most significant digit first.  The first digit is
the anchor of a window of ``DEPTH`` bytes, the place in it whose 24-byte gram hashes lowest: equal windows have equal anchors.
Consecutive windows with one anchor form a span and are dealt together.  A second digit, the span's whole text, settles
spans that occur as a whole before.  A window holds either the ``SIDE`` bytes before its anchor or those after
the anchor's gram; these are the third digit.  Only where different spans of an anchor agree in it are their
single windows compared, the last digit.  Groups that are still equal then are exactly the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEPTH, GRAM = 100, 24
SIDE = (DEPTH - GRAM) // 2

#: Bytes hashed at a time; a longer document is hashed whole.
CHUNK = 1 << 20

#: Different spans of one anchor that a batch sends to the anchor's group.  Others go to the last pass at once, and
#: a FULL row in the group sends its spans there too.
GROUP = 64

SPANS = "deal bigint, span bigint, sides bigint, doc_id bigint, part bigint, state int"
NAMES = ["deal", "span", "sides", "doc_id", "part", "state"]
NEW, SEEN, OPEN, FULL = 0, 1, 2, 3


def pack(start: np.ndarray, size: np.ndarray, left: np.ndarray | int) -> np.ndarray:
    """A span's first window, number of windows and number of those before the anchor's side, in one number.

    A span has at most ``DEPTH`` windows, since all of them hold the anchor.
    """
    return start.astype(np.int64) << 16 | size << 8 | left


def unpack(part: int) -> tuple[int, int, int]:
    return part >> 16, part >> 8 & 255, part & 255


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``DEPTH`` bytes the place of its anchor; and the hash of the gram at each place."""
    wide = data.astype(np.uint64)
    for k in (1, 2, 4):
        wide = wide[:-k] | wide[k:] << np.uint64(8 * k)
    mixed = wide * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    gram = (mixed[:-16] * np.uint64(0xBF58476D1CE4E5B9) + mixed[8:-8]) * np.uint64(0x94D049BB133111EB) + mixed[16:]
    gram ^= gram >> np.uint64(32)
    gram *= np.uint64(0xD6E8FEB86659FD93)
    lowest = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    width, reach = DEPTH - GRAM + 1, 1
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if rest := width - reach:
        lowest = np.minimum(lowest[:-rest], lowest[rest:])
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64), gram.view(np.int64)


def groups(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``CHUNK`` bytes together."""
    first = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > CHUNK:
            yield first, i
            first, total = i, 0
        total += size
    if total:
        yield first, len(sizes)


def spans(docs: list[int], texts: list[bytes]) -> list[np.ndarray]:
    """Columns anchor, span, sides, doc_id and part of all spans of the texts."""
    found = []
    for a, b in groups([len(t) for t in texts]):
        raw = b"".join(texts[a:b])
        if len(raw) < DEPTH:
            continue
        stops = np.cumsum([len(t) for t in texts[a:b]])
        data = np.frombuffer(raw, np.uint8)
        anchor, gram = anchors(data)
        owner = np.repeat(np.arange(b - a), np.diff(stops, prepend=0))
        inside = owner[: len(anchor)] == owner[DEPTH - 1 :]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1 : len(anchor)] != owner[: len(anchor) - 1])
        first = np.flatnonzero(new & inside)
        end = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
        hashed = [xxhash.xxh3_64_intdigest(raw[i:j]) for i, j in zip(first.tolist(), (end + DEPTH - 1).tolist())]
        of, at = owner[first], anchor[first]
        left = np.clip(at - SIDE - first, 0, end - first)  # the first windows need the bytes before the anchor
        step = SIDE // 2

        def side(sign: int) -> np.ndarray:
            near, far = (gram.take(at + sign * k, mode="clip").view(np.uint64) for k in (step, SIDE))
            return (near * np.uint64(0x9E3779B97F4A7C15) + far) >> np.uint64(32)

        sides = (side(-1) << np.uint64(32) | side(1)).view(np.int64)
        start = first - (stops - np.diff(stops, prepend=0))[of]
        found.append([gram[at], np.array(hashed, np.uint64).view(np.int64), sides, np.array(docs[a:b], np.int64)[of], pack(start, end - first, left)])
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5


def settle(key: np.ndarray, span: np.ndarray, doc: np.ndarray, part: np.ndarray, group: int) -> tuple[np.ndarray, np.ndarray]:
    """Settle what one batch can: returns the key to deal each row by, and its state.

    A row equal to an earlier one of the batch is SEEN.  Of a key's different rows ``group`` stay NEW and meet those of
    other batches; any more are OPEN.  Settled rows are dealt by a key of their document, so that no group grows with
    the number of copies.
    """
    order = np.lexsort((part, doc, span, key))
    k, s = key[order], span[order]
    fresh = np.ones(len(k), bool)
    fresh[1:] = (k[1:] != k[:-1]) | (s[1:] != s[:-1])
    head = np.ones(len(k), bool)
    head[1:] = k[1:] != k[:-1]
    nth = np.cumsum(fresh)
    nth -= np.repeat(nth[head], np.diff(np.append(np.flatnonzero(head), len(k))))
    state = np.empty(len(k), np.int64)
    state[order] = np.where(~fresh, SEEN, np.where(nth >= group, OPEN, NEW))
    own = doc * np.int64(0x1E3779B97F4A7C15) ^ np.int64(0x2545F4914F6CDD1D)
    return np.where(state == NEW, key, own), state


def _rows(columns: list[np.ndarray]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 5 + [pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)], NAMES)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        anchor, span, sides, doc, part = spans(batch["doc_id"].to_pylist(), texts)
        deal, state = settle(anchor, span, doc, part, GROUP)
        yield _rows([deal, span, np.where(state == SEEN, 0, sides), doc, part, state])
        full = np.unique(anchor[state == OPEN])
        none = np.zeros_like(full)
        yield _rows([full, none, none, none, none, np.full_like(full, FULL)])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash every window of the open spans; each text comes with its document's open ``parts``."""
    for batch in batches:
        hashes, docs, starts = [], [], []
        for doc, text, parts in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "open"))):
            for start, size, _ in map(unpack, parts):
                places = range(start, start + size)
                hashes += [xxhash.xxh3_64_intdigest(text[i : i + DEPTH]) for i in places]
                starts += places
                docs += [doc] * size
        key, doc = np.array(hashes, np.uint64).view(np.int64), np.array(docs, np.int64)
        part = pack(np.array(starts, np.int64), 1, 0)
        deal, state = settle(key, np.zeros_like(key), doc, part, 1)
        yield _rows([deal, np.zeros_like(key), np.zeros_like(key), doc, part, state])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, kept = [], []
        for text, parts in zip(batch["text"].to_pylist(), batch["parts"].to_pylist()):
            own = []
            for start, end in ((i, i + n + DEPTH - 1) for i, n, _ in map(unpack, sorted(parts))):
                if own and start <= own[-1]["end"]:
                    own[-1]["end"] = max(end, own[-1]["end"])
                else:
                    own.append({"start": start, "end": end})
            edges = [0, *(e for r in own for e in (r["start"], r["end"])), len(text)]
            rest = b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2]))
            runs.append(own)
            kept.append(rest)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, kind), pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])


def first_seen(rows: DataFrame) -> DataFrame:
    """Mark NEW rows that equal an earlier one as SEEN.  Rows are dealt by ``deal`` alone."""
    earlier = Window.partitionBy("deal", "span").orderBy("doc_id", "part")
    again = (F.col("state") == NEW) & (F.row_number().over(earlier) > 1)
    return rows.repartition("deal").withColumn("state", F.when(again, SEEN).otherwise(F.col("state")))


def still_open(rows: DataFrame) -> DataFrame:
    """Mark NEW spans as OPEN if another span of their anchor agrees on a side, and keep the windows of that side.

    Where a FULL row tells of spans outside the group, any window may have its equal there: all NEW spans are OPEN as a whole.
    """
    start, size, left = F.shiftright("part", 16), F.shiftright("part", 8).bitwiseAND(255), F.col("part").bitwiseAND(255)
    sides = {"before": F.shiftrightunsigned("sides", 32), "after": F.col("sides").bitwiseAND(0xFFFFFFFF)}
    marked = rows.withColumn("full", F.max("state").over(Window.partitionBy("deal")) == FULL)
    for name, side in sides.items():
        alike = Window.partitionBy("deal", name)
        marked = marked.withColumn(name, side).withColumn(name, F.min("span").over(alike) != F.max("span").over(alike))
    before, after = ((F.col("full") | F.col(name)) & some for name, some in (("before", left > 0), ("after", left < size)))
    first = F.when(before, start).otherwise(start + left)
    count = F.when(before & after, size).when(before, left).otherwise(size - left)
    opened = (F.col("state") == NEW) & (before | after)
    return marked.withColumns({
        "part": F.when(opened, F.shiftleft(first, 16) + F.shiftleft(count, 8)).otherwise(F.col("part")),
        "state": F.when(opened, OPEN).otherwise(F.col("state")),
    }).drop("full", "before", "after")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte that a string of 100 bytes covers which also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one.  Returns ``doc_id``,
    ``removed`` (the maximal cut runs, in bytes) and ``kept`` (the remaining bytes).  ``doc_id`` must be a unique
    integer; rows without one have no place in the order and are left out.  Null texts are empty, and texts under
    100 bytes keep everything.  Repeats are judged on the texts as they come.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def of(state: int) -> Column:
        return F.collect_list(F.when(F.col("state") == state, F.col("part")))

    found = still_open(first_seen(texts.mapInArrow(_spans, SPANS))).filter(F.col("state").isin(SEEN, OPEN))
    # Stored, because both passes over the texts need it; eight bytes a span.
    found = found.groupBy("doc_id").agg(of(SEEN).alias("seen"), of(OPEN).alias("open")).checkpoint()
    windows = texts.join(found.filter(F.size("open") > 0).drop("seen"), "doc_id").mapInArrow(_windows, SPANS)
    single = first_seen(windows).filter(F.col("state") == SEEN).groupBy("doc_id").agg(F.collect_list("part").alias("single"))
    none = F.array().cast("array<bigint>")
    parts = F.concat(F.coalesce("seen", none), F.coalesce("single", none)).alias("parts")
    cut = texts.join(found.drop("open").join(single, "doc_id", "left"), "doc_id", "left").select("doc_id", "text", parts)
    return cut.mapInArrow(_cut, "doc_id bigint, removed array<struct<start:int,end:int>>, kept binary")
