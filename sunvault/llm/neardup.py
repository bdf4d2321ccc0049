"""Groups of near-duplicate documents by bottom-k sketches of their five-word shingles.

One hash function orders all shingles; a document's sketch is its ``SKETCH`` lowest values.  Inverted lists
of retained values, taken three neighbours at a time, name the documents that may be alike.  Each list ties
its members to two of them, never to all, and the sketch of a pair's union estimates their similarity.  Documents that long lists leave
in doubt are tied once more among themselves.  Tied documents form families, and inside a family every link is decided on full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE, SKETCH, RUN = 5, 40, 3

#: Estimated similarity to a hub, and number of retained runs in short lists, that make sure of a document's near copies.
CLOSE, PRIVATE = 0.75, 12

#: A family is compared in blocks of about so many documents and shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 1500, 1_000_000


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingle hashes of a text, A-Z lower-cased; of all its words if there are fewer than five."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[k : len(each) - size + 1 + k]
        mixed ^= mixed >> np.uint64(31)
    return np.unique((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(1)).astype(np.int64)


def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Set size, hash of the whole set, and its lowest values."""
    for texts in batches:
        sets = [shingles(t) for t in texts]
        content = [np.int64(np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).view(np.int64)) for s in sets]
        yield pd.DataFrame({"n": [len(s) for s in sets], "content": content, "sketch": [s[:SKETCH] for s in sets]})


def components(edges: DataFrame) -> DataFrame:
    """Label each node of undirected ``edges`` (``a``, ``b``) with the smallest node it reaches.

    Every round hangs each node on its smallest neighbour and goes on with the edges between what
    is left, so rounds grow with the logarithm of the longest chain.
    """
    edges = edges.filter("a != b").distinct().checkpoint()
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("label", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parent = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("old"), F.least("a", "b").alias("new")).checkpoint()
        moved = labels.join(parent, labels["label"] == parent["old"], "left")
        labels = moved.select("node", F.coalesce("new", "label").alias("label")).checkpoint()
        for side in ("a", "b"):
            edges = edges.join(parent, edges[side] == parent["old"]).withColumn(side, F.col("new")).drop("old", "new")
        edges = edges.filter("a != b").distinct().checkpoint()
    return labels


def families(sets: DataFrame, least: float) -> DataFrame:
    """Tie documents of ``sets`` (``doc_id``, ``n``, ``sketch``) whose estimated similarity is at least ``least``.

    Sketches of two documents at 0.85 hold three retained neighbours in common but for a chance of 1e-8.  Lists of up to three members
    tie every pair.  In a longer one, neither of the two hubs may be like a pair.  Nothing is lost with a document that is close to
    some hub, since its own near copies are then tied to that hub too, or that has enough retained values in short lists.  The others
    consist of what many documents share; they are tied to each other by list and size, whatever the estimate.
    """
    size = F.size("sketch")
    runs = F.transform(
        F.sequence(F.lit(0), size - RUN), lambda i: F.xxhash64(*[F.get("sketch", i + k) for k in range(RUN)])
    )
    lists = sets.filter(size >= RUN).select(F.explode(runs).alias("run"), "doc_id")
    turn = F.struct(F.xxhash64("doc_id", "run"), "doc_id")
    hubs = lists.groupBy("run").agg(
        F.min(turn)["doc_id"].alias("low"), F.max(turn)["doc_id"].alias("high"), F.count(F.lit(1)).alias("members")
    ).filter("low != high")
    listed = lists.join(hubs, "run")
    tied = listed.select("doc_id", F.explode(F.array("low", "high")).alias("hub")).filter("doc_id != hub")
    pairs = tied.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
    one, other = (sets.select(F.col("doc_id").alias(k), F.col("sketch").alias(f"s{k}")) for k in "ab")
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH)
    alike = F.size(F.array_intersect(F.array_intersect("sa", "sb"), union)) / F.size(union)
    near = pairs.join(one, "a").join(other, "b").select("a", "b", alike.alias("alike")).filter(F.col("alike") >= least).checkpoint()

    close = near.filter(F.col("alike") >= CLOSE).select(F.explode(F.array("a", "b")).alias("doc_id"))
    crowded = listed.filter("members > 3").groupBy("doc_id").agg(F.count(F.lit(1)).alias("long"))
    left = sets.join(crowded, "doc_id").filter(size - RUN + 1 - F.col("long") < PRIVATE).join(close, "doc_id", "left_anti")
    step = F.floor(F.log("n") / -math.log(0.85))
    shelved = left.select("doc_id", F.explode(runs).alias("run"), F.array(step, step + 1).alias("steps")).select("doc_id", "run", F.explode("steps").alias("step"))
    first = shelved.groupBy("run", "step").agg(F.min("doc_id").alias("hub"))
    return components(near.select("a", "b").union(shelved.join(first, ["run", "step"]).select("hub", "doc_id").distinct()))


def links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it reaches over pairs whose common part is ``percent`` of their union.

    Shingles that one set alone has can't be common.  Sets with too many of these are out; the others' common
    parts are counted for all of them at once, as products of 0/1 matrices.
    """
    reach, alive = np.arange(len(sets)), np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    while True:
        if len(alive) < 2:
            return reach
        owner = np.repeat(np.arange(len(alive)), sizes[alive])
        _, column, count = np.unique(np.concatenate([sets[i] for i in alive]), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        stay = 100 * np.bincount(owner[shared], minlength=len(alive)) >= percent * sizes[alive]
        if stay.all():
            break
        alive = alive[stay]
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(alive), len(alive)), np.float32)
    for first in range(0, int(column[-1]) + 1, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((len(alive), 4096), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    whole = sizes[alive][:, None] + sizes[alive][None, :] - common
    linked = (100 * common >= percent * whole) | np.eye(len(alive), dtype=bool)
    label = np.arange(len(alive))
    while True:
        new = np.where(linked, label[None, :], len(alive)).min(1)
        new = new[new]
        if (new == label).all():
            break
        label = new
    reach[alive] = alive[label]
    return reach


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their shingle sets share at least ``percent`` of their union; ``component_id`` is the
    smallest ``doc_id`` reached over links.  Equal sets count once, and their copies share a class.  Texts without words have no set and no links.
    ``doc_id`` must be a unique integer.
    """
    sketch = F.pandas_udf(sketched, "n bigint, content bigint, sketch array<bigint>")
    seen = docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*").checkpoint()
    classes = seen.filter("n > 0").groupBy("n", "content").agg(F.min("doc_id").alias("first"), F.first("sketch").alias("sketch")).checkpoint()
    family = families(classes.select(F.col("first").alias("doc_id"), "n", "sketch"), 0.5)
    sized = family.join(classes.select(F.col("first").alias("node"), "n"), "node")
    blocks = sized.groupBy("label").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = sized.join(blocks, "label").select("node", "label", own.alias("own"), other.alias("other"))
    dealt = dealt.select("node", "label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    members = docs.select(F.col("doc_id").alias("node"), "text").join(dealt, "node")

    def decide(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        reach = links([shingles(t) for t in group["text"]], percent)
        found = pd.DataFrame({"a": group["node"], "b": group["node"].to_numpy()[reach]})
        return found[found["a"] != found["b"]]

    linked = components(members.groupBy("label", "i", "j").applyInPandas(decide, "a bigint, b bigint"))
    reached = classes.join(linked, classes["first"] == linked["node"], "left").select(
        "n", "content", F.coalesce("label", "first").alias("component_id")
    )
    return seen.join(reached, ["n", "content"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
