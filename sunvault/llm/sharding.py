"""A reproducible corpus shuffle whose shard and slot are computed, not sorted.

Rows get gapless global numbers, a keyed Feistel permutation of ``0 .. n-1`` scatters
the numbers, and the permuted number alone gives the shard (remainder) and the slot in
it (quotient).  Nothing is sorted globally and no task sees more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 8


def number_rows(df: DataFrame, name: str, count: str, key: str = "doc_id", buckets: int = 4096) -> DataFrame:
    """Add gapless row numbers from 0 (``name``) and the number of rows (``count``).

    Rows are dealt into ``buckets`` by a hash of ``key`` and numbered inside each bucket in
    order of ``key``, after the rows of the buckets before it.  The numbers depend on the keys
    alone, so a task that runs again after a lost executor gives the same ones.  Rows that
    repeat a key (null is one) lie next to each other in an order that may differ between runs.
    """
    bucket, rank = "__bucket", "__rank"
    dealt = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    every = Window.partitionBy()
    sizes = df.groupBy(dealt.alias(bucket)).agg(F.count(F.lit(1)).alias("__size"))
    before = every.orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At most one row per bucket, so one task holds it all.
    starts = sizes.select(
        bucket,
        (F.sum("__size").over(before) - F.col("__size")).alias("__start"),
        F.sum("__size").over(every).alias(count),
    )
    ranked = df.drop(name, count).withColumn(bucket, dealt).withColumn(
        rank, F.row_number().over(Window.partitionBy(bucket).orderBy(key))
    )
    return (
        ranked.join(F.broadcast(starts), bucket)
        .withColumn(name, F.col("__start") + F.col(rank) - 1)
        .drop(bucket, rank, "__start")
    )


def permuted(number: Column, count: Column, seed: int) -> Column:
    """The place of ``number`` in a keyed permutation of ``0 .. count-1``.

    The number is written with two digits in mixed radix, ``high < rows`` and ``low < cols``
    with ``rows * cols`` just above ``count``; each Feistel round shifts one digit by a keyed
    hash of the other.  A result at or above ``count`` is permuted again until it falls below
    (cycle walking).  Fewer than ``rows`` values lie above, so a second step is already rare; the
    64 steps allowed cover every walk up to 4,096 rows, and beyond that a longer walk has a
    chance below 1e-100.
    """
    rows = F.ceil(F.sqrt(count.cast("double"))).cast("bigint")
    cols = F.ceil(count / rows).cast("bigint")

    def shift(digit: Column, other: Column, turn: Column, radix: Column) -> Column:
        return F.pmod(digit + F.pmod(F.xxhash64(other, turn, F.lit(seed)), radix), radix)

    def one_round(state: Column, turn: Column) -> Column:
        high, low = state["high"], state["low"]
        even = turn % 2 == 0
        return F.struct(
            F.when(even, shift(high, low, turn, rows)).otherwise(high).alias("high"),
            F.when(even, low).otherwise(shift(low, high, turn, cols)).alias("low"),
        )

    def permute(value: Column) -> Column:
        digits = F.struct(
            F.floor(value / cols).cast("bigint").alias("high"), F.pmod(value, cols).alias("low")
        )
        turns = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
        return F.reduce(turns, digits, one_round, lambda s: s["high"] * cols + s["low"])

    return F.reduce(
        F.sequence(F.lit(1), F.lit(64)),
        permute(number),
        lambda value, _: F.when(value < count, value).otherwise(permute(value)),
    )


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 20240229, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Shards differ by one row at most.  The order is a keyed shuffle: equal input keys and the
    same seed give the same shards.  An empty table stays empty; null and empty texts are rows
    like any other; columns already named ``shard`` or ``slot`` are replaced.
    """
    number, count = "__number", "__count"
    numbered = number_rows(docs.drop("shard", "slot"), number, count, key)
    place = "__place"
    return (
        numbered.withColumn(place, permuted(F.col(number), F.col(count), seed))
        .withColumn("shard", F.pmod(F.col(place), F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col(place) / shards).cast("bigint"))
        .drop(number, count, place)
    )
