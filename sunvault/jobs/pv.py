"""Solar reading jobs over a data folder ``root`` holding the raw tables.

Each job takes ``(spark, root)`` and returns its result DataFrame.  Jobs that
write archives write into a fresh folder under the session's shared work folder
and return what they read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunvault.functions import geo, paths, timeops
from sunvault.operators import pv
from sunvault.plans import history
from sunvault.plans import pv as pv_plans
from sunvault.session import ensure_utc, fresh_dir
from sunvault.sources.archive import set_aside
from sunvault.sources.tables import read_table

UTC = timezone.utc
READING_COLUMNS = ["ss_id", "date", "generation_wh", "period_mins", "fetched_at"]


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return read_table(spark, root, "pv_readings"), read_table(spark, root, "pv_systems")


def select_owner_systems(spark: SparkSession, root: str) -> DataFrame:
    """Systems of the main owner, matched exactly."""
    ensure_utc(spark)
    return pv.select_owner_systems(read_table(spark, root, "pv_systems"))


def owner_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the main owner's systems, each reading once."""
    readings, systems = _inputs(spark, root)
    return pv.owner_readings(readings, systems).select(*READING_COLUMNS)


def localize_utc(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its naive date read as UTC, and whether the date was accepted."""
    readings, _ = _inputs(spark, root)
    return pv.localize_utc(readings).select(*READING_COLUMNS, "datetime_GMT", "accepted")


def assign_window(spark: SparkSession, root: str) -> DataFrame:
    """Accepted readings with the monthly, weekly and yearly windows that hold them."""
    readings, _ = _inputs(spark, root)
    stamped = pv.localize_utc(readings).where("accepted")
    return pv.assign_windows(stamped).select(
        "ss_id", "date", "datetime_GMT", "month_start", "week_start", "year_start"
    )


def partition_path(spark: SparkSession, root: str) -> DataFrame:
    """Archive paths of every monthly, yearly and weekly window that holds readings.

    One scan: each reading's date is parsed once and fans out to its three
    windows; readings without an accepted date give null windows, which are
    dropped after the (small) distinct aggregation rather than by a filter
    that would parse every date a second time.
    """
    readings, _ = _inputs(spark, root)
    t = timeops.parse_naive_utc("date")
    period = F.col("period_mins").cast("string")
    stamped = readings.select(
        period.alias("_p"),
        timeops.month_start(t).alias("_m"),
        timeops.week_start_sunday(t).alias("_w"),
        timeops.year_start(t).alias("_y"),
    )
    windows = F.array(
        F.struct(F.concat(F.lit("passiv_"), F.col("_p"), F.lit("min_monthly")).alias("dataset"),
                 F.col("_m").alias("window_start"),
                 (F.col("_m") + F.make_ym_interval(F.lit(0), F.lit(1))).alias("window_end")),
        F.struct(F.concat(F.lit("passiv_"), F.col("_p"), F.lit("min_yearly")).alias("dataset"),
                 F.col("_y").alias("window_start"),
                 (F.col("_y") + F.make_ym_interval(F.lit(1), F.lit(0))).alias("window_end")),
        F.struct(F.lit("pv_weekly").alias("dataset"),
                 F.col("_w").alias("window_start"),
                 (F.col("_w") + F.make_dt_interval(F.lit(7))).alias("window_end")),
    )
    distinct = stamped.select(F.inline(windows)).distinct().where(F.col("window_start").isNotNull())
    return distinct.withColumn("path", paths.partition_path("dataset", "window_start", "window_end"))


def write_partition(spark: SparkSession, root: str) -> DataFrame:
    """Write every monthly 5-minute owner window; one report row per window written."""
    readings, systems = _inputs(spark, root)
    report = pv_plans.write_all_months(readings, systems, fresh_dir(spark, "pv-archive"), 5)
    return spark.createDataFrame(
        [(r["window_start"], r["path"], r["row_count"]) for r in report],
        "window_start timestamp, path string, row_count bigint",
    )


def read_partition(spark: SparkSession, root: str) -> DataFrame:
    """Build the monthly 5-minute owner archive, then load the December 2023 window alone."""
    readings, systems = _inputs(spark, root)
    archive_root = fresh_dir(spark, "pv-archive")
    pv_plans.write_all_months(readings, systems, archive_root, 5)
    start = datetime(2023, 12, 1, 12, tzinfo=UTC)
    stored = pv_plans.archive.read_window(
        spark, archive_root, pv_plans.month_window_path(5, start), pv_plans.WINDOW_SCHEMA
    )
    return stored if stored is not None else spark.createDataFrame([], pv_plans.WINDOW_SCHEMA)


def pv_monthly_archive(spark: SparkSession, root: str) -> DataFrame:
    """January 2024 of the main owner's 5-minute readings as a stored window."""
    readings, systems = _inputs(spark, root)
    start = datetime(2024, 1, 1, 12, tzinfo=UTC)
    archive_root = fresh_dir(spark, "pv-archive")
    result = pv_plans.pv_monthly_archive(readings, systems, archive_root, 5, start)
    set_aside(result.rejects, archive_root, "rejected-dates")
    return result.rows


def pv_yearly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The 2023 yearly 5-minute archive, concatenated from its stored monthly windows."""
    readings, systems = _inputs(spark, root)
    archive_root = fresh_dir(spark, "pv-archive")
    pv_plans.write_all_months(readings, systems, archive_root, 5)
    return pv_plans.pv_yearly_rollup(spark, archive_root, 5, 2023).rows


def missing_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Monthly reading windows since June 2023 that should exist by 20 March 2024 but hold no data."""
    readings, _ = _inputs(spark, root)
    return pv_plans.missing_partitions(
        readings,
        first_start=datetime(2023, 6, 1, 12, tzinfo=UTC),
        lag=1,
        as_of=datetime(2024, 3, 20, tzinfo=UTC),
    )


def pv_archive_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Fill both reading archives' missing windows (October 2023 on, lag 1) in one job."""
    readings, systems = _inputs(spark, root)
    rows, _ = pv_plans.pv_archive_backfill(
        readings,
        systems,
        fresh_dir(spark, "pv-archive"),
        first_start=datetime(2023, 10, 1, 12, tzinfo=UTC),
        lag=1,
        as_of=datetime(2024, 3, 20, tzinfo=UTC),
    )
    return rows


def reuse_or_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Merge late-fetched 5-minute readings into an archive where stored windows win whole.

    Rows fetched before 10 January 2024 stand for the stored archive; the rest
    are the new fetch.
    """
    readings, _ = _inputs(spark, root)
    rows = (
        pv.localize_utc(readings.where(F.col("period_mins") == 5))
        .where("accepted")
        .withColumn("window_start", timeops.month_start("datetime_GMT"))
        .select("window_start", "ss_id", "date", "generation_wh", "fetched_at")
    )
    cutoff = F.lit(datetime(2024, 1, 10, tzinfo=UTC))
    existing = rows.where(F.col("fetched_at") < cutoff)
    incoming = rows.where(F.col("fetched_at") >= cutoff)
    return pv.reuse_or_fetch(existing, incoming)


def request_windows(spark: SparkSession, root: str) -> DataFrame:
    """Feed request ticks for the months November 2023 to February 2024 of every feed period."""
    ensure_utc(spark)
    responses = read_table(spark, root, "api_responses")
    first = datetime(2023, 11, 1, 12, tzinfo=UTC)
    months = [first + relativedelta(months=i) for i in range(4)]
    window = F.array(
        *[
            F.struct(F.lit(s).alias("window_start"), F.lit(s + relativedelta(months=1)).alias("window_end"))
            for s in months
        ]
    )
    ranges = (
        responses.select("period_mins")
        .distinct()
        .select("period_mins", F.inline(window))
    )
    return pv.request_windows(ranges, now=datetime(2024, 3, 2, tzinfo=UTC))


def triage_responses(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every feed response: usable, or which error it carries."""
    ensure_utc(spark)
    return pv.triage_responses(read_table(spark, root, "api_responses")).select(
        "request_id", "status", "outcome"
    )


def ingest_csv_responses(spark: SparkSession, root: str) -> DataFrame:
    """Reading rows parsed from the usable feed responses."""
    ensure_utc(spark)
    rows, rejects = pv.ingest_csv_responses(read_table(spark, root, "api_responses"))
    set_aside(rejects, fresh_dir(spark, "feed"), "rejects")
    return rows


def union_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Parsed feed chunks stacked by column name, with the optional ``flag`` column."""
    ensure_utc(spark)
    responses = read_table(spark, root, "api_responses")
    ok = pv.triage_responses(responses).where(F.col("outcome") == "ok")
    rows, _ = pv.parse_csv_bodies(ok, optional=("flag",))
    return pv.typed_readings(rows).select("request_id", "line_number", "ss_id", "date", "generation_wh", "flag")


def feed_refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Feed requests to repeat because no usable answer has arrived."""
    ensure_utc(spark)
    return pv.refetch_plan(read_table(spark, root, "api_responses"))


def feed_gap_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The fewest time ranges from November 2023 to February 2024 that the feed has yet to answer."""
    ensure_utc(spark)
    span = datetime(2023, 11, 1, 12, tzinfo=UTC), datetime(2024, 3, 1, 12, tzinfo=UTC)
    return pv.feed_gap_ranges(read_table(spark, root, "api_responses"), *span)


def stale_archive_windows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly windows stored before 10 February 2024 that readings fetched since then add to or correct."""
    readings, systems = _inputs(spark, root)
    return pv.stale_windows(readings, systems, datetime(2024, 2, 10, tzinfo=UTC))


def project_osgb(spark: SparkSession, root: str) -> DataFrame:
    """Solar system positions on the British National Grid (easting, northing in metres)."""
    ensure_utc(spark)
    systems = read_table(spark, root, "pv_systems").select(
        "ss_id", "latitude_rounded", "longitude_rounded"
    ).distinct()
    return geo.wgs84_to_osgb(systems, "latitude_rounded", "longitude_rounded")


def reading_history(spark: SparkSession, root: str) -> DataFrame:
    """What was known of every owner reading, and when: corrections are merged into the windows that they touch.

    Readings fetched by 10 January 2024 are stored first, the later ones merged into them.
    """
    readings, systems = _inputs(spark, root)
    archive_root = fresh_dir(spark, "reading-history")
    late = F.col("fetched_at") >= F.lit(datetime(2024, 1, 10, tzinfo=UTC))
    for arrived in (readings.where(~late), readings.where(late)):
        history.merge_readings(arrived, systems, archive_root)
    return history.reading_history(spark, archive_root)


def archive_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the 5-minute archive: one was committed for each month in which readings were fetched."""
    readings, systems = _inputs(spark, root)
    archive_root = fresh_dir(spark, "reading-versions")
    fetched = timeops.calendar_month("fetched_at")
    owned = pv.prepared_owner_readings(readings, systems, 5).select(fetched.alias("month")).distinct()
    for month in sorted(r["month"] for r in owned.collect()):
        # A plain range, so that the files' statistics skip the other months.
        first = month.replace(tzinfo=UTC) if month.tzinfo is None else month
        in_month = pv.in_window("fetched_at", first, first + relativedelta(months=1))
        history.commit_readings(readings.where(in_month), systems, archive_root, 5)
    return history.version_report(spark, archive_root)
