"""Landing area: bz2 extraction per row, bounded fetch retries, manifests."""

from __future__ import annotations

import bz2
import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

SCHEMA = "path string, size_bytes bigint, modified_at timestamp, content binary"


def test_complete_weeks_fetches_only_missing_targets(spark):
    from sunvault.plans import air

    week = dt.datetime(2023, 12, 31)
    weeks = spark.createDataFrame([(week,)], "week_start timestamp")
    held = "cams/20231231-20240107_ozone.nc.zip"
    files = spark.createDataFrame([(held, 4, week, b"held")], SCHEMA)

    def opener(url: str) -> bytes:
        # Stands in for the provider: every request returns a small made-up file.
        return b"netcdf-zip"

    root = tempfile.mkdtemp(prefix="sunvault-landing-")
    result = air.complete_weeks(weeks, files, root, opener=opener, retries=1)
    report = result.report.first()
    assert report["held"] == 1 and len(report["missing"]) == 17 and not report["complete"]
    fetched = result.fetched.collect()
    assert len(fetched) == 17 and all(r["ok"] for r in fetched)
    assert held not in {r["target"] for r in fetched}
    landed = spark.read.parquet(root)
    assert landed.count() == 17 and landed.where(F.col("size_bytes") != 10).count() == 0
