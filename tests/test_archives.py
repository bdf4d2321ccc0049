"""Archives: stored windows win, rewrites replace only what they write, appends are resumable."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from sunvault.jobs import forecast as forecast_jobs
from sunvault.operators import forecast as fc
from sunvault.plans import forecast as forecast_plans
from sunvault.plans import pv as pv_plans
from sunvault.sources import archive
from sunvault.sources.tables import read_table

UTC = dt.timezone.utc


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="sunvault-test-"), name)


def test_stored_month_is_returned_unchanged(spark, data_dir):
    readings = read_table(spark, f"{data_dir}/odd", "pv_readings")
    systems = read_table(spark, f"{data_dir}/odd", "pv_systems")
    root = fresh("pv")
    start = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)
    first = pv_plans.pv_monthly_archive(readings, systems, root, 5, start)
    n = first.rows.count()
    assert first.report and first.report[0]["row_count"] == n
    assert first.report[0]["path"] == "2024/01/202401_5min.parquet"
    # A second run with different input must not touch the stored window.
    second = pv_plans.pv_monthly_archive(readings.limit(0), systems, root, 5, start)
    assert second.report == []
    assert second.rows.count() == n
    # Zone-suffixed and unparsable dates are set aside with a reason.
    reasons = {r["reason"] for r in first.rejects.select("reason").distinct().collect()}
    assert reasons <= {"zone_suffix", "unparsable", "missing"}


def test_rewriting_windows_replaces_only_those(spark, data_dir):
    readings = read_table(spark, f"{data_dir}/odd", "pv_readings")
    systems = read_table(spark, f"{data_dir}/odd", "pv_systems")
    root = fresh("pv")
    report = pv_plans.write_all_months(readings, systems, root, 5)
    counts = {r["path"]: r["row_count"] for r in report}
    december = "2023/12/202312_5min.parquet"
    rows = pv_plans.owner_month_rows(readings, systems, 5).where(F.col("path") == december).limit(3)
    archive.write_windows(rows, root)
    for path, n in counts.items():
        got = spark.read.parquet(f"{root}/{path}").count()
        assert got == (3 if path == december else n)


def test_read_partition_lists_only_its_window(spark, data_dir):
    readings = read_table(spark, f"{data_dir}/odd", "pv_readings")
    systems = read_table(spark, f"{data_dir}/odd", "pv_systems")
    root = fresh("pv")
    pv_plans.write_all_months(readings, systems, root, 5)
    path = pv_plans.month_window_path(5, dt.datetime(2023, 12, 1, 12, tzinfo=UTC))
    df = archive.read_window(spark, root, path, pv_plans.WINDOW_SCHEMA)
    assert df.inputFiles() and all("/2023/12/202312_5min.parquet/" in f for f in df.inputFiles())
    assert archive.read_window(spark, root, "1999/01/199901_5min.parquet", pv_plans.WINDOW_SCHEMA) is None


def test_backfill_rerun_writes_nothing(spark, data_dir):
    readings = read_table(spark, f"{data_dir}/odd", "pv_readings")
    systems = read_table(spark, f"{data_dir}/odd", "pv_systems")
    root = fresh("pv")
    args = dict(first_start=dt.datetime(2023, 10, 1, 12, tzinfo=UTC), lag=1, as_of=dt.datetime(2024, 3, 20, tzinfo=UTC))
    rows, written = pv_plans.pv_archive_backfill(readings, systems, root, **args)
    assert written
    again, written_again = pv_plans.pv_archive_backfill(readings, systems, root, **args)
    assert written_again == []
    assert again.count() == rows.count()


def _scan_inputs(spark, data_dir):
    products = read_table(spark, f"{data_dir}/sf0.1", "sat_products").where(F.col("satellite") == "rss")
    images = read_table(spark, f"{data_dir}/sf0.1", "sat_images")
    return products, images


def test_forecast_run_rewrite_replaces_only_that_run(spark, data_dir):
    cells = read_table(spark, f"{data_dir}/sf0.01", "nwp_cells").where(F.col("model") == "gfs")
    root = fresh("runs")
    forecast_plans.write_forecast_runs(cells, root)
    before = forecast_plans.read_runs(spark, root).groupBy("init_time").count().collect()
    target = dt.datetime(2024, 1, 1, 6, tzinfo=UTC)
    forecast_plans.write_runs(
        fc.assemble_runs(cells.where(F.col("init_time") == F.lit(target)))[0].limit(5), root, ["step_index"]
    )
    after = {r["init_time"]: r["count"] for r in forecast_plans.read_runs(spark, root).groupBy("init_time").count().collect()}
    for r in before:
        expected = 5 if r["init_time"] == dt.datetime(2024, 1, 1, 6) else r["count"]
        assert after[r["init_time"]] == expected


def test_write_forecast_run_reports_one_partition_per_run(spark, data_dir):
    cells = read_table(spark, f"{data_dir}/sf0.01", "nwp_cells").where(F.col("model") == "gfs")
    result = forecast_plans.write_forecast_runs(cells, fresh("runs"))
    runs = cells.select("init_time").distinct().count()
    assert len(result.report) == runs
    assert all(r["path"].startswith("model=gfs/init_date=") for r in result.report)
    assert forecast_jobs.write_forecast_run(spark, f"{data_dir}/sf0.01").count() == result.assembled.count()


def test_monthly_forecast_window_is_reused(spark, data_dir):
    cells = read_table(spark, f"{data_dir}/sf0.01", "nwp_cells")
    root = fresh("nwp")
    month = dt.datetime(2024, 1, 1, tzinfo=UTC)
    n = forecast_plans.nwp_monthly_archive(cells, root, "gfs", month).count()
    assert n > 0
    assert forecast_plans.nwp_monthly_archive(cells.limit(0), root, "gfs", month).count() == n


def test_archive_files_are_zstd(spark, data_dir):
    import glob

    import pyarrow.parquet as pq

    readings = read_table(spark, f"{data_dir}/odd", "pv_readings")
    systems = read_table(spark, f"{data_dir}/odd", "pv_systems")
    root = fresh("pv")
    pv_plans.pv_monthly_archive(readings, systems, root, 5, dt.datetime(2024, 1, 1, 12, tzinfo=UTC))
    files = glob.glob(f"{root}/2024/01/202401_5min.parquet/*.parquet")
    assert files
    meta = pq.ParquetFile(files[0]).metadata
    assert meta.row_group(0).column(0).compression == "ZSTD"


def test_window_without_commit_marker_is_rewritten(spark, data_dir):
    readings = read_table(spark, f"{data_dir}/odd", "pv_readings")
    systems = read_table(spark, f"{data_dir}/odd", "pv_systems")
    root = fresh("pv")
    start = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)
    path = "2024/01/202401_5min.parquet"
    # A writer that died before committing: data files but no _SUCCESS marker.
    readings.limit(3).select("ss_id", "date", "generation_wh").write.parquet(f"{root}/{path}")
    os.remove(f"{root}/{path}/_SUCCESS")
    assert archive.read_window(spark, root, path, pv_plans.WINDOW_SCHEMA) is None
    result = pv_plans.pv_monthly_archive(readings, systems, root, 5, start)
    assert result.report and result.rows.count() == result.report[0]["row_count"] > 3
