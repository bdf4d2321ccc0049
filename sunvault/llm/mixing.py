"""Mix sources to target weights by systematic sampling.

Every document of a source is expected the same number of times, its source's target over
its source's size.  Within a source the expected copies are summed along the documents, from
small ones to large ones; with one random offset per source, a document is taken once for each
whole number its stretch of the sum crosses.  Neighbours in that order have similar sizes, so the
words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunvault.llm.text import words
from sunvault.session import work_dir

KEYS = ["__source", "__no_source", "__class", "__part"]


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Add each source's ``__target`` to ``sizes`` (``__source``, ``__no_source``, ``source_size``).

    Sources in code-point order, null last, take the ``weights`` in turn and share ``share`` times
    all words.  No target exceeds ``most`` times its source; what is cut off goes to the others
    by weight.  A source is full when its limit over its weight is low, so one pass along that
    ratio finds the level at which the rest is shared.
    """
    by_name, by_level, every = Window.orderBy("__no_source", "__source"), Window.orderBy("__level", "__no_source", "__source"), Window.partitionBy()
    nth = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("__weight", F.element_at(F.array(*map(F.lit, weights)), nth + 1).cast("double"))
    weighed = weighed.withColumn("__limit", F.col("source_size") * F.lit(most)).withColumn(
        "__level", F.col("__limit") / F.col("__weight")
    )
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)

    def rest(column: str) -> Column:
        return F.sum(column).over(every) - F.coalesce(F.sum(column).over(before), F.lit(0.0))

    to_share = F.sum("source_size").over(every) * F.lit(share) - F.coalesce(F.sum("__limit").over(before), F.lit(0.0))
    levelled = weighed.withColumn("__share", to_share / rest("__weight"))
    full = F.col("__level") <= F.col("__share")
    level = F.min(F.when(~full, F.struct("__level", "__share"))).over(every)["__share"]
    return levelled.withColumn(
        "__target", F.when(full, F.col("__limit")).otherwise(level * F.col("__weight"))
    ).drop("__weight", "__limit", "__level", "__share")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 20240229,
    parts: int = 64,
    size: Column | None = None,
) -> DataFrame:
    """Add ``size`` (words, or what the argument counts), ``source_size``, ``target`` and ``copies`` (how often to take the row).

    ``copies`` never exceeds ``most`` rounded up.  Documents of a source are summed in classes of
    similar size, each dealt into ``parts`` by a hash of the id, so that a hot source or thousands of
    equal documents never meet in one task.  Results depend on the rows alone.  A null text has size
    0; null is a source of its own; a source without words has target 0 and its rows get 0 copies.
    """
    work_dir(docs.sparkSession)
    if size is None:
        size = F.size(words(F.col("text"))).cast("bigint")
    rows = docs.withColumn("size", size).drop("source_size", "target", "copies").withColumns({
        "__source": F.coalesce("source", F.lit("")),
        "__no_source": F.col("source").isNull(),
        "__part": F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(parts)).cast("int"), F.lit(0)),
        "__class": F.coalesce(F.floor(F.log2(F.col("size") + 1.0) * 8).cast("int"), F.lit(0)),
    })
    # Stored, because the totals and the places both need it; a row per source, class and part.
    groups = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("__rows"), F.sum("size").alias("__words")).checkpoint()
    sizes = groups.groupBy("__source", "__no_source").agg(F.sum("__words").alias("source_size"))
    along = Window.partitionBy("__source", "__no_source").orderBy("__class", "__part")
    starts = (
        groups.withColumn("__start", F.sum("__rows").over(along) - F.col("__rows"))
        .drop("__rows", "__words")
        .join(source_targets(sizes, weights, share, most), ["__source", "__no_source"])
    )
    place = Window.partitionBy(*KEYS).orderBy("size", "doc_id")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("__source", "__no_source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    position = F.col("__start") + F.col("__place")
    crossed = F.floor(rate * position + offset) - F.floor(rate * (position - 1) + offset)
    return (
        rows.withColumn("__place", F.row_number().over(place))
        .join(starts, KEYS)
        .withColumnRenamed("__target", "target")
        .withColumn("copies", crossed.cast("int"))
        .drop(*KEYS, "__place", "__start")
    )
