"""Physical plans: pushed filters, pruned columns and broadcast joins where they are meant to be."""

from __future__ import annotations

from sunvault.jobs import forecast, pv, satellite


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_owner_readings_broadcasts_the_system_list(spark, data_dir):
    text = plan_text(pv.owner_readings(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_run_filters_reach_the_scan(spark, data_dir):
    text = plan_text(forecast.merge_variables(spark, f"{data_dir}/sf0.01"))
    pushed = text.split("PushedFilters: [")[1].split(", ReadSchema")[0]
    assert "EqualTo(model,gfs)" in pushed and "EqualTo(init_" in pushed
    read = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "member" not in read and "step_type" not in read


def test_pixel_jobs_read_only_needed_columns(spark, data_dir):
    text = plan_text(satellite.select_roi(spark, f"{data_dir}/sf0.01"))
    assert "attrs" not in text.split("ReadSchema")[1].split("\n")[0]


def test_no_python_in_native_jobs(spark, data_dir):
    for df in (pv.localize_utc(spark, f"{data_dir}/sf0.01"), satellite.quantize_half(spark, f"{data_dir}/sf0.01"),
               forecast.gfs_run_assembly(spark, f"{data_dir}/sf0.01")):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_archive_reads_prune_partitions(spark, data_dir):
    import tempfile

    from pyspark.sql import functions as F

    from sunvault.plans import forecast as forecast_plans
    from sunvault.sources.tables import read_table

    cells = read_table(spark, f"{data_dir}/sf0.01", "nwp_cells").where(F.col("model") == "gfs")
    root = tempfile.mkdtemp(prefix="sunvault-runs-")
    forecast_plans.write_forecast_runs(cells, root)
    one_run = forecast_plans.read_runs(spark, root, "gfs").where(
        (F.col("init_date") == "2024-01-01") & (F.col("run_hour") == "06")
    )
    text = plan_text(one_run)
    filters = text.split("PartitionFilters: [")[1].split("]")[0]
    assert "model" in filters and "init_date" in filters and "run_hour" in filters
    assert one_run.count() == one_run.where(F.col("init_time") == "2024-01-01 06:00:00").count() > 0
