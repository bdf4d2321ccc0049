"""Prefix trie of conversations: which openings many of them share, and what sharing them saves.

Distinct conversations, sorted turn by turn, are cut into shards.  A shard writes its trie as balanced parentheses: one opens where a node
begins and one closes where its subtree ends.  Minima of the nesting depth over blocks find each closing parenthesis, so a subtree is a range, and
sums over it are differences of cumulative arrays.  Only nodes on a shard's first or last conversation, its spines, may go on in
another shard.  They enter the next, far smaller round with what hangs on them, until one shard holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunvault.llm.text import words

#: Distinct conversations of one shard.
SHARD = 4096

NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ending string"
)
MARK = "struct<depth: int, members: bigint, first: bigint, children: bigint, leaves: bigint, saved: bigint, ending: string>"
PATH = "array<struct<a: bigint, b: bigint, words: int>>"
NONE = np.iinfo(np.int64).max


def minima(values: np.ndarray) -> list[np.ndarray]:
    """The values, their least ones by blocks of two, of four and so on."""
    levels = [values]
    while len(levels[-1]) > 1:
        if len(levels[-1]) % 2:
            levels[-1] = np.append(levels[-1], NONE)
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    return levels


def find_close(levels: list[np.ndarray], opens: np.ndarray) -> np.ndarray:
    """For each opening parenthesis the one that closes it: the first later place where the nesting is less deep."""
    outside = levels[0][opens] - 1
    block, height, open_ = opens + 1, np.full(len(opens), -1), np.arange(len(opens))
    for k, low in enumerate(levels):
        for right in (False, True):  # a block, then its neighbour if both have the same parent
            here = open_[block[open_] % 2 == 1] if right else open_
            hit = low[block[here]] <= outside[here]
            height[here[hit]] = k
            block[here[~hit]] += 1
            open_ = open_[height[open_] < 0]
        block[open_] //= 2
    for k in range(len(levels) - 1, 0, -1):
        down = np.flatnonzero(height >= k)
        block[down] *= 2
        block[down] += levels[k - 1][block[down]] > outside[down]
    return block


def range_min(levels: list[np.ndarray], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least value of each range ``low`` to ``high``, the end excluded."""
    least, low, high = np.full(len(low), NONE), low.copy(), high.copy()
    for level in levels:
        left = np.flatnonzero((low < high) & (low % 2 == 1))
        least[left] = np.minimum(least[left], level[low[left]])
        low[left] += 1
        right = np.flatnonzero((low < high) & (high % 2 == 1))
        high[right] -= 1
        least[right] = np.minimum(least[right], level[high[right]])
        low //= 2
        high //= 2
    return least


class Shard:
    """The trie of sorted, distinct paths.  Node 0 is the root; the others are numbered as they open."""

    def __init__(self, paths: pa.ListArray, marks: pa.ListArray):
        size = self.size = paths.value_lengths().to_numpy().astype(np.int64)
        a, b, word_count = (c.to_numpy().astype(np.int64) for c in paths.flatten().flatten())
        self.start = np.cumsum(size) - size
        item = np.repeat(np.arange(len(size)), size)
        depth = np.arange(len(a)) - self.start[item] + 1
        # How many turns each path shares with the one before it.
        twin = np.where((item > 0) & (depth <= size[item - 1]), self.start[item - 1] + depth - 1, -1)
        differs = np.append(np.flatnonzero((twin < 0) | (a != a[twin]) | (b != b[twin])), NONE)
        shared = np.minimum(differs[np.searchsorted(differs, self.start)] - self.start, size)
        opened = depth > shared[item]
        count = int(opened.sum()) + 1
        # A turn that is shared belongs to the node of its depth that opened last.
        order = np.argsort(depth, kind="stable")
        floor = depth[order] * count
        self.node = np.empty(len(a), np.int64)
        self.node[order] = np.maximum.accumulate(np.where(opened, np.cumsum(opened), 0)[order] + floor) - floor
        above = np.where(depth > 1, self.node[np.arange(len(a)) - 1], 0) if len(a) else self.node
        self.depth, self.parent, self.words, self.a, self.b = (
            np.concatenate([[0], column[opened]]) for column in (depth, above, word_count, a, b)
        )
        before = np.concatenate([[0], size[:-1]])
        runs = np.concatenate([[0, 1], np.stack([before - shared, size - shared], 1).ravel(), [size[-1] + 1]])
        brackets = np.repeat(np.resize([-1, 1], len(runs)), runs)
        opens = np.flatnonzero(brackets > 0)
        closes = find_close(minima(np.cumsum(brackets)), opens)
        self.end = np.arange(count) + (closes - opens + 1) // 2
        # Every pair of brackets with nothing between them is a leaf.
        self.inner = closes > opens + 1
        self._attach(marks, count)

    def _attach(self, marks: pa.ListArray, count: int) -> None:
        item = np.repeat(np.arange(len(self.size)), marks.value_lengths().to_numpy())
        depth, members, first, children, leaves, saved, self.endings = marks.flatten().flatten()
        depth = depth.to_numpy()
        at = np.zeros(len(depth), np.int64)
        at[depth > 0] = self.node[(self.start[item] + depth - 1)[depth > 0]]
        self.members, self.children, self.leaves, self.saved = (np.zeros(count, np.int64) for _ in range(4))
        for total, column in ((self.members, members), (self.children, children), (self.leaves, leaves), (self.saved, saved)):
            np.add.at(total, at, column.to_numpy())
        firsts = np.full(count, NONE)
        np.minimum.at(firsts, at, first.to_numpy())
        self.first = range_min(minima(firsts), np.arange(count), self.end)
        self.ending = np.full(count, -1)
        ends = self.endings.is_valid().to_numpy(zero_copy_only=False)
        self.ending[at[ends]] = np.flatnonzero(ends)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sums over each subtree, its top included."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.end] - total[:-1]

    def spine(self, item: int) -> np.ndarray:
        """The nodes of one path from the root down."""
        return np.concatenate([[0], self.node[self.start[item] : self.start[item] + self.size[item]]])

    def keys(self, wanted: np.ndarray) -> dict[int, str]:
        """Names of nodes that are the same in every shard; a wanted node's parent must be wanted too."""
        names = {0: "0"}
        for v in np.flatnonzero(wanted)[1:].tolist():
            turn = f"{names[self.parent[v]]} {self.a[v]} {self.b[v]}"
            names[v] = hashlib.blake2b(turn.encode(), digest_size=16).hexdigest()
        return names


def _summed_up(items: pa.Table, last: bool, later: bool) -> pa.RecordBatch:
    """Finished nodes of a shard and, unless it is the ``last``, its first and last path with all that hangs on them.

    In ``later`` rounds all nodes were on a spine, so others may look for them by their key.
    """
    items = items.combine_chunks()
    paths, marks = (items[c].chunk(0) for c in ("path", "marks"))
    trie = Shard(paths, marks)
    ends = [] if last else sorted({0, len(paths) - 1})
    spines = [trie.spine(i) for i in ends]
    on_spine = np.zeros(len(trie.end), bool)
    for nodes in spines:
        on_spine[nodes] = True
    keys = trie.keys(on_spine | later)
    members = trie.below(trie.members)
    children = trie.children + np.bincount(trie.parent[1:], minlength=len(on_spine))
    leaves = trie.below(trie.leaves + (~trie.inner & (trie.children == 0) & ~on_spine))
    saved = trie.below(trie.saved + np.where(on_spine, 0, (members - 1) * trie.words))

    done = np.flatnonzero(~on_spine)
    parent = trie.parent[done]
    known = (done > 0) & ~on_spine[parent]
    ending = pa.array(trie.ending[done], mask=trie.ending[done] < 0)
    rows = {
        "conv_id": pa.array(trie.first[done]),
        "depth": pa.array(trie.depth[done]),
        "parent_conv_id": pa.array(trie.first[parent], mask=~known),
        "n_convs": pa.array(members[done]),
        "n_children": pa.array(children[done]),
        "n_leaves": pa.array(leaves[done]),
        "saved_tokens": pa.array(saved[done]),
        "ending": trie.endings.take(ending),
        "key": pa.array([keys[v] for v in done.tolist()] if later else [None] * len(done), pa.string()),
        "parent_key": pa.array([keys[p] if p_open else None for p, p_open in zip(parent.tolist(), on_spine[parent].tolist())], pa.string()),
    }
    # What hangs on a spine node is its subtree without those of its children on a spine.
    hanging = [members.copy(), children.copy(), leaves.copy(), saved.copy()]
    inside = np.flatnonzero(on_spine)[1:]
    for total, part in zip(hanging, (members, np.ones_like(members), leaves, saved)):
        np.subtract.at(total, trie.parent[inside], part[inside])
    marked, told = [], set()
    for nodes in spines:
        new = [v for v in nodes.tolist() if v not in told]
        told.update(new)
        names = ("members", "children", "leaves", "saved")
        marked.append([
            {"depth": trie.depth[v], "first": trie.first[v], "ending": trie.endings[trie.ending[v]].as_py() if trie.ending[v] >= 0 else None}
            | {name: total[v] for name, total in zip(names, hanging)}
            for v in new
        ])
    open_paths = pa.concat_arrays([pa.nulls(len(done), paths.type), paths.take(pa.array(ends, pa.int64()))])
    open_marks = pa.concat_arrays([pa.nulls(len(done), marks.type), pa.array(marked, marks.type)])
    columns = [pa.concat_arrays([c, pa.nulls(len(ends), c.type)]) for c in rows.values()]
    return pa.RecordBatch.from_arrays([*columns, open_paths, open_marks], [*rows, "path", "marks"])


def _shards(shard: int, last: bool, later: bool):
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if not last and sum(map(len, held)) >= shard:
                yield _summed_up(pa.Table.from_batches(held), last, later)
                held = []
        if sum(map(len, held)):
            yield _summed_up(pa.Table.from_batches(held), last, later)

    return summed


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns as hashes and word counts, and a name for the whole sequence: ``conv_id``, ``path``, ``ending``.

    Rows go by ``turn``, nulls first, then by role and text; null roles and texts are empty.  ``conversations`` may list more
    ``conv_id``, which have no turns.  Rows without ``conv_id`` belong to no conversation and are left out.
    """
    plain = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).filter("conv_id is not null")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    turn = F.struct(
        place.alias("place"),
        F.xxhash64("role", "text").alias("a"),
        F.xxhash64(F.lit(1), "role", "text").alias("b"),
        F.size(words(F.col("text"))).alias("words"),
    )
    paths = plain.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("path"))
    paths = paths.select("conv_id", F.transform("path", lambda t: t.dropFields("place")).cast(PATH).alias("path"))
    if conversations is not None:
        empty = conversations.select("conv_id").distinct().join(paths, "conv_id", "left_anti")
        paths = paths.unionByName(empty.withColumn("path", F.array().cast(PATH)))
    return paths.withColumn("ending", F.concat_ws(" ", F.xxhash64("path"), F.xxhash64(F.lit(1), "path")))


def prefix_trie(paths: DataFrame, shard: int = SHARD) -> DataFrame:
    """A row for every distinct opening of the conversations in ``paths``, a result of ``conversation_paths``.

    ``conv_id`` is the smallest conversation that opens so and ``depth`` the number of its turns; together they name the node.
    ``parent_conv_id`` names the node one turn above.  ``n_convs`` conversations open so.  ``n_leaves`` counts the nodes without
    ``n_children`` in the subtree, and ``saved_tokens`` the words that the subtree spares by keeping each shared turn once.  ``ending`` is the name of the
    conversations that end there, null if none do.  The root is left out only if there are no conversations.
    A task holds ``shard`` conversations' paths at a time.
    """
    spark = paths.sparkSession
    mark = F.struct(
        F.size("path").alias("depth"), F.col("members"), F.col("first"), F.lit(0).alias("children"), F.lit(0).alias("leaves"),
        F.lit(0).alias("saved"), F.col("ending"),
    )
    alike = paths.groupBy("path", "ending").agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("first"))
    items = alike.select("path", F.array(mark).cast(f"array<{MARK}>").alias("marks")).checkpoint()
    schema = f"{NODE}, key string, parent_key string, path {PATH}, marks array<{MARK}>"
    rounds: list[DataFrame] = []
    while True:
        size = items.count()
        last = size <= shard
        parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(size / shard))
        dealt = items.coalesce(1) if last else items.repartitionByRange(parts, "path")
        found = dealt.sortWithinPartitions("path").mapInArrow(_shards(shard, last, bool(rounds)), schema).checkpoint()
        rounds.append(found.filter("depth is not null").drop("path", "marks"))
        if last:
            break
        items = found.filter("depth is null").select("path", "marks")
    columns = [c.split()[0] for c in NODE.split(", ")]
    nodes = rounds[0]
    for later in rounds[1:]:
        nodes = nodes.union(later)
    if len(rounds) == 1:
        return nodes.select(columns)
    above = nodes.filter("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    named = nodes.filter("parent_key is not null").join(above, "parent_key").withColumn("parent_conv_id", F.col("above"))
    return nodes.filter("parent_key is null").select(columns).union(named.select(columns))
