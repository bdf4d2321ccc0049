"""Reading archives that remember: what was known of each reading at any time, and every stored version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunvault import specs
from sunvault.functions import timeops
from sunvault.operators import pv
from sunvault.sources import versions

READING = ["period_mins", "ss_id", "datetime_GMT"]
FETCH_SCHEMA = "period_mins int, ss_id bigint, datetime_GMT timestamp, fetched_at timestamp, generation_wh double"
HISTORY_SCHEMA = f"{FETCH_SCHEMA}, begins boolean, known_until timestamp"
ROW_SCHEMA = "ss_id bigint, date string, generation_wh double, datetime_GMT timestamp, fetched_at timestamp"


def _window_key() -> Column:
    return F.concat(F.date_format(timeops.month_start("datetime_GMT"), "yyyy-MM"), F.lit("-"), F.col("period_mins"), F.lit("min"))


def _stamped(readings: DataFrame, systems: DataFrame, owner: str) -> DataFrame:
    """The owner's readings of both feeds with their time; NaN is missing."""
    rows = pv.owner_readings(readings.where(F.col("period_mins").isin(*specs.PV_PERIODS)), systems, owner)
    stamped = rows.withColumn("datetime_GMT", timeops.parse_naive_utc("date")).where(F.col("datetime_GMT").isNotNull())
    return stamped.withColumn("generation_wh", F.nanvl("generation_wh", F.lit(None).cast("double")))


def fetched_values(readings: DataFrame, systems: DataFrame, owner: str = specs.PV_OWNER) -> DataFrame:
    """The owner's readings of both feeds: one value per reading and time of fetching.

    NaN is missing.  If rows fetched at once differ, the greatest value counts.  Copies are combined before the shuffle.
    """
    return _stamped(readings, systems, owner).groupBy(*READING, "fetched_at").agg(F.max("generation_wh").alias("generation_wh"))


def latest_values(readings: DataFrame, systems: DataFrame, owner: str = specs.PV_OWNER) -> DataFrame:
    """The owner's readings as they are known now: the value fetched last, by the rule of :func:`fetched_values`."""
    last = F.max(F.struct("fetched_at", "generation_wh"))
    return _stamped(readings, systems, owner).groupBy(*READING).agg(last.alias("last")).select(*READING, "last.generation_wh")


def with_spans(fetched: DataFrame) -> DataFrame:
    """Mark the fetches at which a reading's value ``begins`` to differ, and until when it was then known as such."""
    fetches = Window.partitionBy(*READING).orderBy("fetched_at")
    later = Window.partitionBy(*READING).orderBy(F.desc("fetched_at")).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("generation_wh").eqNullSafe(F.lag("generation_wh").over(fetches)) & (F.row_number().over(fetches) > 1)
    marked = fetched.withColumn("begins", ~same)
    return marked.withColumn("known_until", F.last(F.when(F.col("begins"), F.col("fetched_at")), ignorenulls=True).over(later))


def merge_readings(readings: DataFrame, systems: DataFrame, root: str, owner: str = specs.PV_OWNER) -> list[str]:
    """Merge newly fetched readings, however late, into the history at ``root``; returns the windows that were rebuilt.

    All fetches are kept, not only those that changed a value, so rows may arrive in any order and more than once.  Only windows
    with new rows are read and written, and readers see them change all at once.
    """
    spark = readings.sparkSession
    new = fetched_values(readings, systems, owner).withColumn("window", _window_key())
    touched = sorted(r["window"] for r in new.select("window").distinct().collect())
    columns = [*READING, "fetched_at", "generation_wh", "window"]
    stored = versions.read_version(spark, root, HISTORY_SCHEMA, windows=touched).select(columns)
    both = stored.unionByName(new.select(columns)).groupBy("window", *READING, "fetched_at").agg(F.max("generation_wh").alias("generation_wh"))
    versions.commit(with_spans(both), root, HISTORY_SCHEMA, replace=True)
    return touched


def reading_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per reading and unbroken time during which its value was known."""
    return versions.read_version(spark, root, HISTORY_SCHEMA).where("begins").select(
        "period_mins", timeops.month_start("datetime_GMT").alias("window_start"), "ss_id", "datetime_GMT", "generation_wh",
        F.col("fetched_at").alias("known_from"), "known_until",
    )


def known_at(spark: SparkSession, root: str, when: datetime) -> DataFrame:
    """The readings as the archive knew them at time ``when``, each at most once."""
    until = F.col("known_until")
    return reading_history(spark, root).where((F.col("known_from") <= F.lit(when)) & (until.isNull() | (until > F.lit(when))))


def commit_readings(readings: DataFrame, systems: DataFrame, root: str, period_mins: int, owner: str = specs.PV_OWNER) -> int:
    """Add the owner's readings of one feed to the versioned archive at ``root``, repeats included, as its next version."""
    rows = pv.prepared_owner_readings(readings, systems, period_mins, owner)
    kept = rows.withColumn("window", _window_key()).select("ss_id", "date", "generation_wh", "datetime_GMT", "fetched_at", "window")
    return versions.commit(kept, root, ROW_SCHEMA)


def version_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and energy of every window in every version, and whether that version added rows to it.

    Each stored piece is summed once, however many versions share it.
    """
    log = versions.read_log(spark, root)
    pieces = [(r["window"], r["piece"]) for r in log.select("window", "piece").distinct().collect()]
    energy = F.sum(F.nanvl("generation_wh", F.lit(None).cast("double")))
    sums = versions.read_pieces(spark, root, ROW_SCHEMA, pieces).groupBy("window", "piece").agg(
        F.min(timeops.month_start("datetime_GMT")).alias("window_start"), F.count(F.lit(1)).alias("rows"), energy.alias("energy")
    )
    return log.join(sums, ["window", "piece"]).groupBy("version", "window_start").agg(
        F.sum("rows").alias("row_count"), F.coalesce(F.sum("energy"), F.lit(0.0)).alias("energy_wh"), F.bool_or("changed").alias("changed")
    )
