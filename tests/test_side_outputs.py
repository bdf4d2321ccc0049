"""What jobs leave out of their results is stored with the reason."""

from __future__ import annotations

import glob

from sunvault.jobs import forecast, pv, satellite
from sunvault.session import work_dir


def stored(spark, job, folder, name):
    """Rows that ``job`` sets aside as table ``name``."""
    pattern = f"{work_dir(spark).removeprefix('file:')}/*/{name}"
    before = set(glob.glob(pattern))
    job(spark, folder)
    (new,) = set(glob.glob(pattern)) - before
    return spark.read.parquet(new)


def test_left_out_rows_are_stored(spark, data_dir):
    small, large = f"{data_dir}/odd", f"{data_dir}/sf0.1"
    assert {r["reason"] for r in stored(spark, pv.pv_monthly_archive, small, "rejected-dates").collect()} >= {"zone_suffix"}
    assert "reason" in stored(spark, pv.ingest_csv_responses, small, "rejects").columns
    assert stored(spark, forecast.gfs_run_assembly, large, "conflicts").where("low < high").count() > 0
    assert "null_fraction" in stored(spark, satellite.satellite_monthly_archive, large, "quality").columns
    assert set(stored(spark, satellite.satellite_monthly_archive, large, "rejects").columns) == {"product_id", "reason"}
