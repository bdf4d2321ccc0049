"""Solar reading archives: monthly windows, yearly roll-ups and backfills."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from dateutil.relativedelta import relativedelta
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sunvault import specs
from sunvault.functions import paths, timeops
from sunvault.operators import pv
from sunvault.sources import archive

WINDOW_SCHEMA = "ss_id bigint, date string, generation_wh double, datetime_GMT timestamp"
WINDOW_COLUMNS = ["ss_id", "date", "generation_wh", "datetime_GMT"]


def monthly_dataset(period_mins: int) -> str:
    """Name of the monthly reading archive of one feed period."""
    return f"passiv_{period_mins}min_monthly"


def yearly_dataset(period_mins: int) -> str:
    """Name of the yearly reading archive of one feed period."""
    return f"passiv_{period_mins}min_yearly"


def month_window(year: int, month: int) -> tuple[datetime, datetime]:
    """The monthly window ``[1st 12:00, next 1st 12:00)`` UTC of a calendar month."""
    start = datetime(year, month, 1, specs.PV_MONTH_OFFSET_HOURS, tzinfo=timezone.utc)
    return start, start + relativedelta(months=1)


def month_window_path(period_mins: int, start: datetime) -> str:
    """Archive path of the monthly window starting at ``start``."""
    return paths.window_path(monthly_dataset(period_mins), start, start + relativedelta(months=1))


def owner_month_rows(
    readings: DataFrame, systems: DataFrame, period_mins: int, owner: str = specs.PV_OWNER
) -> DataFrame:
    """Owner rows of one feed labelled with their monthly window and its archive path."""
    rows = pv.prepared_owner_readings(readings, systems, period_mins, owner)
    end = F.col("month_start") + F.make_ym_interval(F.lit(0), F.lit(1))
    return rows.select(
        *WINDOW_COLUMNS,
        F.col("month_start").alias("window_start"),
        paths.partition_path(F.lit(monthly_dataset(period_mins)), F.col("month_start"), end).alias("path"),
    )


@dataclass
class WindowResult:
    rows: DataFrame
    report: list[Row]
    rejects: DataFrame | None = None


def pv_monthly_archive(
    readings: DataFrame,
    systems: DataFrame,
    root: str,
    period_mins: int,
    start: datetime,
    owner: str = specs.PV_OWNER,
) -> WindowResult:
    """One owner month ``[start, start + 1 month)`` as a stored archive window.

    A window already stored is returned unchanged.  Otherwise the owner's rows
    of the feed are selected, stamped UTC, written under the window's path and
    read back.  Dates with a zone suffix or that do not parse are set aside.
    """
    spark = readings.sparkSession
    end = start + relativedelta(months=1)
    path = month_window_path(period_mins, start)
    stored = archive.read_window(spark, root, path, WINDOW_SCHEMA)
    if stored is not None:
        return WindowResult(stored, [])
    feed = readings.where(F.col("period_mins") == period_mins)
    rejects = pv.rejected_dates(pv.owner_readings(feed, systems, owner))
    rows = owner_month_rows(readings, systems, period_mins, owner).where(
        pv.in_window("datetime_GMT", start, end)
    )
    report = archive.write_window(rows, root, path, start, WINDOW_SCHEMA)
    stored = archive.read_or_empty(spark, f"{root}/{path}", WINDOW_SCHEMA)
    return WindowResult(stored, report, rejects)


def write_all_months(
    readings: DataFrame, systems: DataFrame, root: str, period_mins: int, owner: str = specs.PV_OWNER
) -> list[Row]:
    """Write every monthly window holding owner rows of the feed; report rows and path."""
    return archive.write_windows(owner_month_rows(readings, systems, period_mins, owner), root)


def read_months(spark: SparkSession, root: str, period_mins: int) -> DataFrame:
    """Rows of all stored monthly windows of one feed, with the start of their window."""
    months = f"{root}/[0-9][0-9][0-9][0-9]/[0-9][0-9]/*_{period_mins}min.parquet"
    try:
        rows = spark.read.schema(WINDOW_SCHEMA).option("recursiveFileLookup", True).parquet(months)
    except AnalysisException as err:
        if not archive.is_missing(err):
            raise
        rows = spark.createDataFrame([], WINDOW_SCHEMA)
    return rows.withColumn("month_start", timeops.month_start("datetime_GMT"))


def pv_yearly_rollup(spark: SparkSession, root: str, period_mins: int, year: int) -> WindowResult:
    """Concatenate a year's stored monthly windows (no aggregation) into one yearly file.

    The year's months are the monthly windows starting in ``year``; only their
    folders are read.  The yearly file goes to ``YYYY/YYYY_{N}min.parquet``.
    """
    starts = [month_window(year, m)[0] for m in range(1, 13)]
    parts = []
    for s in starts:
        w = archive.read_window(spark, root, month_window_path(period_mins, s), WINDOW_SCHEMA)
        if w is not None:
            parts.append(w.withColumn("month_start", F.lit(s)))
    schema = WINDOW_SCHEMA + ", month_start timestamp"
    rows = parts[0] if parts else spark.createDataFrame([], schema)
    for p in parts[1:]:
        rows = rows.unionByName(p)
    ystart = datetime(year, 1, 1, tzinfo=timezone.utc) + relativedelta(hours=specs.PV_YEAR_OFFSET_HOURS)
    ypath = paths.window_path(yearly_dataset(period_mins), ystart, ystart + relativedelta(years=1))
    rows.write.mode("overwrite").option("compression", archive.ARCHIVE_CODEC).parquet(f"{root}/{ypath}")
    stored = spark.read.schema(schema).parquet(f"{root}/{ypath}")
    return WindowResult(stored, [Row(window_start=ystart, path=ypath)])


def expected_windows(
    spark: SparkSession, datasets: list[str], first_start: datetime, lag: int, as_of: datetime
) -> DataFrame:
    """Monthly windows from ``first_start`` that ended by ``as_of``, minus the latest ``lag``."""
    starts = []
    s = first_start
    while s + relativedelta(months=1) <= as_of:
        starts.append(s)
        s = s + relativedelta(months=1)
    starts = starts[: max(len(starts) - lag, 0)]
    rows = [(d, s, s + relativedelta(months=1)) for d in datasets for s in starts]
    return spark.createDataFrame(rows, "dataset string, window_start timestamp, window_end timestamp")


def missing_partitions(
    readings: DataFrame, first_start: datetime, lag: int, as_of: datetime,
    periods: tuple[int, ...] = specs.PV_PERIODS,
) -> DataFrame:
    """Expected monthly windows of the reading archives that hold no data.

    A window holds data when a reading of the dataset's period with an accepted
    date falls inside it.  The held windows are one row per window, so the anti
    join against the (tiny) calendar is cheap.
    """
    spark = readings.sparkSession
    datasets = [monthly_dataset(p) for p in periods]
    expected = expected_windows(spark, datasets, first_start, lag, as_of)
    held = (
        readings.where(F.col("period_mins").isin(*periods))
        .select(
            F.concat(F.lit("passiv_"), F.col("period_mins"), F.lit("min_monthly")).alias("dataset"),
            timeops.month_start(timeops.parse_naive_utc("date")).alias("window_start"),
        )
        .distinct()
        .where(F.col("window_start").isNotNull())
    )
    return expected.join(held, ["dataset", "window_start"], "left_anti")


def pv_archive_backfill(
    readings: DataFrame,
    systems: DataFrame,
    root: str,
    first_start: datetime,
    lag: int,
    as_of: datetime,
    periods: tuple[int, ...] = specs.PV_PERIODS,
    owner: str = specs.PV_OWNER,
) -> tuple[DataFrame, list[Row]]:
    """Fill every missing monthly window of the reading archives in one job.

    Missing windows are those of the calendar with no stored folder.  All of
    their rows are computed in one pass over the readings and each window is
    written once; stored windows are never rewritten, so a rerun writes nothing.
    """
    spark = readings.sparkSession
    datasets = {monthly_dataset(p): p for p in periods}
    calendar = expected_windows(spark, list(datasets), first_start, lag, as_of).collect()
    todo = []
    for w in calendar:
        path = paths.window_path(w["dataset"], w["window_start"], w["window_end"])
        if archive.read_window(spark, root, path, WINDOW_SCHEMA) is None:
            todo.append((datasets[w["dataset"]], w["window_start"]))
    written: list[Row] = []
    if todo:
        wanted = spark.createDataFrame(todo, "period_mins int, window_start timestamp")
        rows = None
        for p in periods:
            part = owner_month_rows(readings, systems, p, owner).withColumn("period_mins", F.lit(p))
            rows = part if rows is None else rows.unionByName(part)
        rows = rows.join(F.broadcast(wanted), ["period_mins", "window_start"], "left_semi")
        written = archive.write_windows(rows.drop("period_mins"), root)
    parts = []
    for w in calendar:
        path = paths.window_path(w["dataset"], w["window_start"], w["window_end"])
        stored = archive.read_window(spark, root, path, WINDOW_SCHEMA)
        if stored is not None:
            parts.append(
                stored.select(
                    F.lit(datasets[w["dataset"]]).cast("int").alias("period_mins"),
                    F.lit(w["window_start"]).alias("window_start"),
                    *WINDOW_COLUMNS,
                )
            )
    schema = "period_mins int, window_start timestamp, " + WINDOW_SCHEMA
    out = parts[0] if parts else spark.createDataFrame([], schema)
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, written
