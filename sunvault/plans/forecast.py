"""Forecast run assembly and archives.

Assembled runs are stored in a table partitioned by ``model``, ``init_date`` and
``run_hour`` with dynamic partition overwrite, so rewriting a run replaces
exactly that run.  Rows are range-partitioned by run, step and pressure level
before writing, so files hold contiguous steps in order without funnelling a
run through one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sunvault import specs
from sunvault.functions import paths, timeops
from sunvault.operators import forecast as fc
from sunvault.operators import messages
from sunvault.sources import archive

RUN_SCHEMA = (
    "init_time timestamp, step_hours int, step_index int, variable string, pressure_hpa int, "
    "level_index int, cell bigint, value double, model string, init_date string, run_hour string"
)
ICON_SCHEMA = (
    "init_time timestamp, step_hours int, variable string, pressure_hpa int, cell bigint, "
    "latitude double, longitude double, value double, model string, init_date string, run_hour string"
)
MONTH_SCHEMA = (
    "month_start timestamp, init_time timestamp, step_hours int, variable string, "
    "pressure_hpa int, cell bigint, value double"
)
REGION_SCHEMA = (
    "month_start timestamp, init_time timestamp, step_hours int, variable string, pressure_hpa int, "
    "latitude double, longitude double, value float, area string, month string"
)


def ordered_pressure_run(cells: DataFrame) -> DataFrame:
    """Pressure-level fields merged per key and ordered by step, then pressure.

    ``step_index`` ranks the run's steps over all level types and
    ``level_index`` its pressure levels, both from 0.
    """
    p = cells.where(F.col("level_type") == "isobaricInhPa")
    keys = [*fc.RUN, "step_hours", "variable", "level", "cell"]
    merged = fc.merge_values(p, keys).where(~F.col("conflict"))
    steps, levels = fc.step_level_index(cells)
    rows = merged.join(steps, [*fc.RUN, "step_hours"]).join(
        levels.withColumnRenamed("pressure_hpa", "level"), [*fc.RUN, "level"]
    )
    return rows.orderBy(*fc.RUN, "step_index", "level_index", "variable", "cell").select(
        "step_hours", "step_index", "level", "level_index", "variable", "cell", "value"
    )


def _partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "init_date": F.date_format("init_time", "yyyy-MM-dd"),
        "run_hour": F.date_format("init_time", "HH"),
    })


def run_keys(cells: DataFrame) -> list[str]:
    """Partition keys ``model/init_date/run_hour`` of the runs in ``cells`` (a small list)."""
    keys = _partition_columns(cells.select(*fc.RUN).distinct()).collect()
    return [f"{r['model']}/{r['init_date']}/{r['run_hour']}" for r in keys]


def write_runs(rows: DataFrame, root: str, order: list[str], schema: str | None = None,
               runs: list[str] | None = None) -> list[Row]:
    """Write runs as ``model/init_date/run_hour`` partitions, replacing only those runs.

    Returns one report row per run written: rows and partition path.  The
    report is read back from the written partitions (pruned to ``runs`` when
    given), not recomputed from the input plan.
    """
    parts = _partition_columns(rows)
    # The cell closes the range key, so even one run and step holding most rows
    # can be split across tasks.
    (
        parts.repartitionByRange(*fc.RUN, *order, "cell")
        .sortWithinPartitions(*fc.RUN, *order, "cell")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", archive.ARCHIVE_CODEC)
        .partitionBy("model", "init_date", "run_hour")
        .parquet(root)
    )
    written = archive.read_or_empty(rows.sparkSession, root, schema or RUN_SCHEMA)
    if runs is not None:
        written = written.where(F.concat_ws("/", "model", "init_date", "run_hour").isin(*runs))
    report = written.groupBy("model", "init_time", "init_date", "run_hour").agg(F.count(F.lit(1)).alias("rows"))
    return [
        Row(model=r["model"], init_time=r["init_time"], rows=r["rows"],
            path=f"model={r['model']}/init_date={r['init_date']}/run_hour={r['run_hour']}")
        for r in report.collect()
    ]


@dataclass
class RunResult:
    assembled: DataFrame
    conflicts: DataFrame
    report: list[Row]


def write_forecast_runs(cells: DataFrame, root: str) -> RunResult:
    """Assemble every run in ``cells`` (merged, named, positioned) and store each as a partition."""
    rows, conflicts = fc.assemble_runs(cells)
    keys = run_keys(cells)
    report = write_runs(rows, root, ["step_index", "level_index"], runs=keys)
    stored = read_runs(cells.sparkSession, root).where(
        F.concat_ws("/", "model", "init_date", "run_hour").isin(*keys)
    )
    return RunResult(stored, conflicts, report)


def read_runs(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Stored assembled runs (optionally of one model; the filter prunes partitions)."""
    df = archive.read_or_empty(spark, root, RUN_SCHEMA)
    return df.where(F.col("model") == model) if model else df


def icon_run(cells: DataFrame, grid: DataFrame, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Assemble unstructured-grid runs: stack pressure fields, merge with surface, locate cells.

    Surface fields keep their variable name; pressure fields are stacked so a
    level missing at a step appears with a null value.  Conflicting keys,
    cells without coordinates and fields with no data are set aside.  Each run is stored as its own
    partition and read back.
    """
    kept = fc.filter_level_types(cells)
    surface_keys = [*fc.RUN, "step_hours", "variable", "cell"]
    surface = fc.merge_values(kept.where(F.col("level_type") == "surface"), surface_keys)
    stacked, level_conflicts = fc.stack_levels_steps(kept)
    rows = surface.where(~F.col("conflict")).select(
        *surface_keys, F.lit(None).cast("int").alias("pressure_hpa"), "value"
    ).unionByName(
        stacked.select(*fc.RUN, "step_hours", "variable", F.col("level").cast("int").alias("pressure_hpa"), "cell", "value")
    )
    located, orphans = fc.attach_coordinates(rows, grid)
    keys = run_keys(cells)
    write_runs(located, root, ["step_hours", "pressure_hpa"], ICON_SCHEMA, runs=keys)
    spark = cells.sparkSession
    stored = archive.read_or_empty(spark, root, ICON_SCHEMA).where(
        F.concat_ws("/", "model", "init_date", "run_hour").isin(*keys)
    )
    set_aside = {
        "surface_conflicts": surface.where("conflict").select(*surface_keys, "low", "high"),
        "level_conflicts": level_conflicts,
        "no_coordinates": orphans,
        # Fields, and steps of a field, with no data in the run: reported, then skipped.
        "missing_fields": fc.missing_fields(cells),
    }
    return stored, set_aside


def nwp_monthly_archive(cells: DataFrame, root: str, model: str, month_start: datetime) -> DataFrame:
    """One model's runs of a calendar month collected into a monthly archive window.

    A stored window is returned unchanged; otherwise every run with
    ``init_time`` in the month is assembled, written as one window and read back.
    """
    spark = cells.sparkSession
    end = month_start + relativedelta(months=1)
    path = paths.window_path(model, month_start, end)
    stored = archive.read_window(spark, root, path, MONTH_SCHEMA)
    if stored is not None:
        return stored
    month_cells = cells.where(
        (F.col("model") == model) & (F.col("init_time") >= F.lit(month_start)) & (F.col("init_time") < F.lit(end))
    )
    keys = [*fc.RUN, "step_hours", "variable", "pressure_hpa", "cell"]
    rows = fc.merge_values(fc.assembled_fields(month_cells), keys).where("not conflict")
    (
        rows.select(F.lit(month_start).alias("month_start"), "init_time", "step_hours", "variable",
                    "pressure_hpa", "cell", "value")
        .repartitionByRange("init_time", "step_hours", "variable", "cell")
        .sortWithinPartitions("init_time", "step_hours", "variable", "cell")
        .write.mode("overwrite")
        .option("compression", archive.ARCHIVE_CODEC)
        .parquet(f"{root}/{path}")
    )
    return archive.read_or_empty(spark, f"{root}/{path}", MONTH_SCHEMA)


def regional_archive(decoded: DataFrame, root: str, areas: dict[str, tuple[float, float, float, float]] = specs.FORECAST_AREAS) -> DataFrame:
    """Merged points of named messages, archived as one window per area and calendar month of the run.

    Stored windows stay as they are; a window without points is not stored.  Returns the whole archive.
    """
    spark = decoded.sparkSession
    held = archive.read_or_empty(spark, root, REGION_SCHEMA).select("area", "month").distinct().collect()
    stored = spark.createDataFrame(held, "area string, month string")
    rows = messages.in_areas(messages.merged_points(decoded).where("not conflict"), areas).select(
        "area", F.date_format("init_time", "yyyy-MM").alias("month"), timeops.calendar_month("init_time").alias("month_start"),
        "init_time", "step_hours", "variable", "pressure_hpa", "latitude", "longitude", F.col("value").cast("float").alias("value"),
    )
    (
        rows.join(F.broadcast(stored), ["area", "month"], "left_anti")
        .repartitionByRange("area", "month", "init_time", "step_hours", "variable", "latitude")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", archive.ARCHIVE_CODEC)
        .partitionBy("area", "month")
        .parquet(root)
    )
    return archive.read_or_empty(spark, root, REGION_SCHEMA)
