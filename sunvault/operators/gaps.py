"""Which archive windows should exist by now but hold no data, for archives of any grain and lag."""

from __future__ import annotations

from datetime import datetime

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunvault.functions import timeops
from sunvault.operators import landing

GRAINS = {"month": relativedelta(months=1), "week": relativedelta(weeks=1)}


def expected_windows(
    spark: SparkSession, archives: dict[str, tuple[str, int]], first_start: datetime, as_of: datetime
) -> DataFrame:
    """Windows of each archive (``name: (grain, lag)``) from ``first_start`` that ended by ``as_of``, minus the latest ``lag``.

    ``first_start`` must be the start of a window of every grain used.
    """
    rows = []
    for name, (grain, lag) in archives.items():
        length, count = GRAINS[grain], 0
        while first_start + length * (count + 1) <= as_of:
            count += 1
        rows += [(name, first_start + length * i, first_start + length * (i + 1)) for i in range(count - lag)]
    return spark.createDataFrame(rows, "dataset string, window_start timestamp, window_end timestamp")


def held_windows(products: DataFrame, cells: DataFrame, files: DataFrame) -> DataFrame:
    """Months with satellite scans or forecast runs, and weeks with landed air-quality files."""
    scans = products.select(F.col("satellite").alias("dataset"), timeops.calendar_month("sensing_start").alias("window_start"))
    runs = cells.select(F.col("model").alias("dataset"), timeops.calendar_month("init_time").alias("window_start"))
    month_end = F.col("window_start") + F.make_ym_interval(F.lit(0), F.lit(1))
    months = scans.distinct().unionByName(runs.distinct()).withColumn("window_end", month_end)
    name = r"^cams/(\d{8})-(\d{8})_[^/]+\.nc\.zip\z"
    start, end = (
        F.try_to_timestamp(F.concat(F.regexp_extract("path", name, i), F.lit("+0000")), F.lit("yyyyMMddZ")) for i in (1, 2)
    )
    weeks = landing.landed(files).select(F.lit("cams").alias("dataset"), start.alias("window_start"), end.alias("window_end"))
    return months.unionByName(weeks.distinct())


def archive_gaps(expected: DataFrame, held: DataFrame) -> DataFrame:
    """The ``expected`` windows that are not ``held``."""
    return expected.join(held, ["dataset", "window_start", "window_end"], "left_anti")
