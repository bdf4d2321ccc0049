"""Forecast points stored by place, so that a reader of an area opens only the files that reach into it.

Points are sorted along a curve that goes through latitude, longitude and step at once.  Each file then holds a small part of the
globe and of the run, and a small table keeps the bounds of every file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunvault.sources import archive

POINT_SCHEMA = (
    "init_time timestamp, step_hours int, variable string, pressure_hpa int, y int, x int, latitude double, longitude double, value float"
)
BOUNDS_SCHEMA = "file string, south double, north double, west double, east double"
#: Bits of each axis in a place's number on the curve.
BITS = 7


def curve(*axes: Column) -> Column:
    """Place on a space-filling curve: the bits of ``axes`` (0 up to 1) in turn, the highest first."""
    cells = [F.greatest(F.lit(0), F.least(F.floor(a * (1 << BITS)), F.lit((1 << BITS) - 1))).cast("long") for a in axes]
    place = F.lit(0).cast("long")
    for bit in range(BITS):
        for k, cell in enumerate(cells):
            place = place + F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1)), bit * len(cells) + k)
    return place


def store_by_place(points: DataFrame, root: str, rows_per_file: int = 5_000_000, last_step: int = 384) -> None:
    """Store forecast ``points`` (longitudes from -180 up to 180) under ``root``, a new folder, with the bounds of every file.

    The curve deals the points out evenly, however many one field or run has.
    """
    place = curve((F.col("latitude") + 90) / 180, (F.col("longitude") + 180) / 360, F.col("step_hours") / last_step)
    placed = points.withColumn("_place", F.coalesce(place, F.lit(-1)))
    data = f"{root}/data"
    placed.repartitionByRange("_place", "init_time", "variable").sortWithinPartitions("_place", "init_time", "variable").drop("_place").write.option(
        "maxRecordsPerFile", rows_per_file
    ).option("compression", archive.ARCHIVE_CODEC).parquet(data)
    stored = archive.read_or_empty(points.sparkSession, data, POINT_SCHEMA)
    stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min("latitude").alias("south"), F.max("latitude").alias("north"), F.min("longitude").alias("west"), F.max("longitude").alias("east")
    ).write.parquet(f"{root}/bounds")


def files_in_area(spark: SparkSession, root: str, area: tuple[float, float, float, float]) -> list[str]:
    """The files whose bounds meet ``area`` (west, south, east, north)."""
    west, south, east, north = area
    bounds = archive.read_or_empty(spark, f"{root}/bounds", BOUNDS_SCHEMA)
    met = bounds.where((F.col("south") <= north) & (F.col("north") >= south) & (F.col("west") <= east) & (F.col("east") >= west))
    return [f"{root}/data/{r['file']}" for r in met.select("file").collect()]


def read_area(spark: SparkSession, root: str, area: tuple[float, float, float, float] | None) -> DataFrame:
    """The stored points inside ``area``, bounds inclusive; none without an area."""
    files = files_in_area(spark, root, area) if area else []
    if not files:
        return spark.createDataFrame([], POINT_SCHEMA)
    west, south, east, north = area
    return spark.read.schema(POINT_SCHEMA).parquet(*files).where(F.col("latitude").between(south, north) & F.col("longitude").between(west, east))


def fleet_area(systems: DataFrame, margin: float) -> tuple[float, float, float, float] | None:
    """The box around all solar systems, widened by ``margin`` degrees; None if no system has a position."""
    lat, lon = (F.nanvl(c, F.lit(None).cast("double")) for c in ("latitude_rounded", "longitude_rounded"))
    box = tuple(systems.agg(F.min(lon) - margin, F.min(lat) - margin, F.max(lon) + margin, F.max(lat) + margin).first())
    return None if None in box else box
