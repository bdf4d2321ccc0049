"""Hot keys: one system, variable or run holding a large share of rows stays whole and is not funnelled."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from sunvault.operators import forecast as fc
from sunvault.operators import pv


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_system_readings_stay_whole_and_broadcast(spark):
    readings = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500 + 100).cast("long").alias("ss_id"),
        F.lit("2024-01-02 10:00:00").alias("date"),
        F.col("id").cast("double").alias("generation_wh"),
        F.lit(5).alias("period_mins"),
        F.lit(dt.datetime(2024, 2, 1)).alias("fetched_at"),
    )
    systems = spark.createDataFrame([(7, "Passiv"), (7, "Passiv"), (101, "Passiv"), (102, "passiv")],
                                    "ss_id bigint, owner_name string")
    # Stored, as the system list is: Spark knows the size of a file, not that of rows from Python.
    folder = tempfile.mkdtemp(prefix="sunvault-systems-")
    systems.write.mode("overwrite").parquet(folder)
    out = pv.owner_readings(readings, spark.read.parquet(folder))
    # A third of all readings belong to system 7, listed twice; each reading is kept exactly once.
    assert out.count() == readings.where(F.col("ss_id").isin(7, 101)).count()
    assert out.where(F.col("ss_id") == 7).count() == 10000
    plan = final_plan(out)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_hot_variable_dense_grid_is_complete_and_not_shuffled_on_the_variable(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for step in (0, 3, 6):
        for level in (500, 850):
            for cell in range(2000):
                rows.append(("icon_global", t0, step, None, "isobaricInhPa", level, "t", "instant", cell, 1.0 * cell))
    rows += [("icon_global", t0, 0, None, "isobaricInhPa", 500, "u", "instant", 1, 2.0)]
    cells = spark.createDataFrame(
        rows, "model string, init_time timestamp, step_hours int, member int, level_type string, level int, "
              "variable string, step_type string, cell bigint, value double",
    ).where(~((F.col("variable") == "t") & (F.col("step_hours") == 6) & (F.col("level") == 850)))
    stacked, conflicts = fc.stack_levels_steps(cells)
    counts = {r["variable"]: r["count"] for r in stacked.groupBy("variable").count().collect()}
    assert counts == {"t": 3 * 2 * 2000, "u": 1}
    assert stacked.where((F.col("step_hours") == 6) & (F.col("level") == 850) & F.col("value").isNotNull()).count() == 0
    assert conflicts.count() == 0
    plan = final_plan(stacked)
    assert "BroadcastHashJoin" in plan
