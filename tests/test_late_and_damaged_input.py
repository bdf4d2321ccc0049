"""Data that arrives late, in many files or damaged.  All rows here are made up."""

from __future__ import annotations

import bz2
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sunvault.functions import pixels
from sunvault.jobs import pv as pv_jobs
from sunvault.plans import forecast, pv
from sunvault.sources.tables import SCHEMAS, read_table

START = dt.datetime(2024, 1, 1)
END = dt.datetime(2024, 1, 1, 0, 4)


def scan(product, end=END):
    return (product, "rss", "msg-rss-native", START, end, START, [f"{product}.nat"])


def image(product, channel="IR_108", end=END):
    return (product, "rss", channel, end, 1, 2, -500000.0, 4600000.0, -3000.0, 3000.0, [250.0, 251.0], {})


def test_month_without_data_is_built_again(spark, data_dir):
    folder, root = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="sunvault-month-")
    readings, systems = read_table(spark, folder, "pv_readings"), read_table(spark, folder, "pv_systems")
    month = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    assert pv.pv_monthly_archive(readings.limit(0), systems, root, 5, month).rows.count() == 0
    assert pv.pv_monthly_archive(readings, systems, root, 5, month).rows.count() > 0
    cells = read_table(spark, folder, "nwp_cells").where("model = 'gfs' and step_hours = 0")
    assert forecast.nwp_monthly_archive(cells.limit(0), root, "gfs", month).count() == 0
    assert forecast.nwp_monthly_archive(cells, root, "gfs", month).count() > 0


def test_empty_body_is_skipped(spark):
    folder = tempfile.mkdtemp(prefix="sunvault-feed-")
    bodies = [(1, 5, "", "", 200, ""), (2, 5, "", "", 200, "ss_id,date,generation_wh\n7,2024-01-01 00:00:00,1.5"), (3, 5, "", "", 200, "\n")]
    spark.createDataFrame(bodies, SCHEMAS["api_responses"]).write.parquet(f"{folder}/api_responses.parquet")
    assert [(r["request_id"], r["ss_id"], r["flag"]) for r in pv_jobs.union_chunks(spark, folder).collect()] == [(2, 7, None)]


def test_unknown_channel_has_no_value(spark):
    rows = spark.createDataFrame([("IR_108", 250.0), ("IR_999", 250.0), (None, 250.0)], "channel string, v double")
    assert [r[0] is None for r in rows.select(pixels.rescale("channel", "v")).collect()] == [False, True, True]
