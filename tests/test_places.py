"""Forecast points stored by place: area reads open few files and lose no row."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from sunvault.plans import places
from sunvault.sources.tables import SCHEMAS


def test_an_area_opens_few_files(spark):
    root = f"{tempfile.mkdtemp(prefix='sunvault-places-')}/points"
    # Made-up fields over the whole globe every 4 degrees, with one hot field.
    grid = spark.range(46).select(F.col("id").cast("int").alias("y"), F.explode(F.sequence(F.lit(0), F.lit(89))).alias("x"))
    points = grid.select(
        F.lit(dt.datetime(2024, 1, 1)).alias("init_time"), F.explode(F.array(*[F.lit(s) for s in (0, 3, 3, 3, 81)])).alias("step_hours"), F.lit("t").alias("variable"),
        F.lit(None).cast("int").alias("pressure_hpa"), "y", "x", (90.0 - 4 * F.col("y")).alias("latitude"), (4.0 * F.col("x") - 180).alias("longitude"),
        F.when(F.col("x") > 3, F.rand(1)).cast("float").alias("value"),
    ).checkpoint()
    places.store_by_place(points, root, rows_per_file=300)
    area = (-12.0, 46.0, 6.0, 62.0)
    inside = points.where("latitude between 46 and 62 and longitude between -12 and 6")
    got = places.read_area(spark, root, area)
    assert got.count() == inside.count() > 0 and got.exceptAll(inside.select(got.columns)).count() == 0
    opened, files = set(got.inputFiles()), spark.read.parquet(f"{root}/data").inputFiles()
    assert len(opened) <= len(files) / 5
    assert places.read_area(spark, root, (-180.0, -90.0, 180.0, 90.0)).count() == points.count()


def test_no_positions(spark):
    systems = spark.createDataFrame([(1, "Passiv", None, float("nan"), 1.0, None, None)], SCHEMAS["pv_systems"])
    assert places.fleet_area(systems, 4.0) is None
    assert places.read_area(spark, "/nowhere", None).collect() == []
