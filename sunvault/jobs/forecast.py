"""Forecast jobs over a data folder ``root`` holding the decoded cell table and grid."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunvault.operators import forecast as fc
from sunvault.operators import messages, skill, sphere
from sunvault.plans import forecast as plans
from sunvault.plans import history, places
from sunvault.session import ensure_utc, fresh_dir, work_dir
from sunvault.sources.archive import set_aside
from sunvault.sources.tables import read_table

UTC = timezone.utc
CELL_COLUMNS = ["init_time", "step_hours", "level_type", "level", "variable", "step_type", "cell", "value"]


def _cells(spark: SparkSession, root: str, model: str | None = None,
           init_time: datetime | None = None) -> DataFrame:
    ensure_utc(spark)
    cells = read_table(spark, root, "nwp_cells")
    if model is not None:
        cells = cells.where(F.col("model") == model)
    if init_time is not None:
        cells = cells.where(F.col("init_time") == F.lit(init_time))
    return cells


def filter_level_types(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows on surface, above-ground and pressure levels."""
    return fc.filter_level_types(_cells(spark, root))


def qualify_variables(spark: SparkSession, root: str) -> DataFrame:
    """Every model's fields with names that cannot clash across level types."""
    return fc.qualify_variables(_cells(spark, root))


def normalize_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every model's fields in one shared schema."""
    return fc.normalize_fields(_cells(spark, root))


def merge_variables(spark: SparkSession, root: str) -> DataFrame:
    """The 2 m and 10 m fields of the first GFS run aligned in one row per step and cell."""
    cells = _cells(spark, root, "gfs", datetime(2024, 1, 1, tzinfo=UTC)).where(
        F.col("level_type") == "heightAboveGround"
    )
    merged, conflicts = fc.merge_variables(cells, ["t2m", "d2m", "r2", "u10", "v10"], ["step_hours", "cell"])
    set_aside(conflicts, fresh_dir(spark, "merged-variables"), "conflicts")
    return merged


def merge_surface_and_levels(spark: SparkSession, root: str) -> DataFrame:
    """The first ICON run's surface and pressure fields in one row per step and cell."""
    cells = _cells(spark, root, "icon_global", datetime(2024, 1, 1, tzinfo=UTC))
    rows, conflicts = fc.merge_surface_and_levels(cells, ["step_hours", "cell"])
    set_aside(conflicts, fresh_dir(spark, "merged-levels"), "conflicts")
    return rows


def attach_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """ICON rows with the latitude and longitude of their cell."""
    cells = _cells(spark, root, "icon_global").select(*CELL_COLUMNS)
    rows, orphans = fc.attach_coordinates(cells, read_table(spark, root, "grid_cells"))
    set_aside(orphans, fresh_dir(spark, "located-cells"), "no_coordinates")
    return rows.select(*CELL_COLUMNS, "latitude", "longitude")


def order_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Pressure fields of the first GFS run, ordered by step then pressure with both positions."""
    return plans.ordered_pressure_run(_cells(spark, root, "gfs", datetime(2024, 1, 1, tzinfo=UTC)))


def stack_levels_steps(spark: SparkSession, root: str) -> DataFrame:
    """Pressure variables of the first ICON run stacked into full step x level x cell blocks."""
    cells = _cells(spark, root, "icon_global", datetime(2024, 1, 1, tzinfo=UTC))
    stacked, _ = fc.stack_levels_steps(cells)
    return stacked.select("variable", "step_hours", "level", "cell", "value")


def combine_steps(spark: SparkSession, root: str) -> DataFrame:
    """The 2 January 18:00 GFS run with every step x variable x cell, null where absent."""
    cells = _cells(spark, root, "gfs", datetime(2024, 1, 2, 18, tzinfo=UTC))
    combined, _ = fc.combine_steps(fc.assembled_fields(cells))
    return combined.select("init_time", "step_hours", "variable", "pressure_hpa", "cell", "value")


def ensemble_stats(spark: SparkSession, root: str) -> DataFrame:
    """Ensemble mean and spread per field and cell."""
    return fc.ensemble_stats(_cells(spark, root, "ecmwf_ens"))


def missing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Fields, and steps of a field, with no data in each run."""
    return fc.missing_fields(_cells(spark, root)).select(
        "model", "init_time", "level_type", "level", "variable", "step_type", "missing_steps", "all_missing"
    )


def run_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run: expected and present field-steps, cells and conflicting keys."""
    return fc.run_completeness(_cells(spark, root))


def pack_tiles(spark: SparkSession, root: str) -> DataFrame:
    """ICON fields packed into dense blocks of 100 cells."""
    tiles, conflicts = fc.pack_tiles(_cells(spark, root, "icon_global"), 100)
    set_aside(conflicts, fresh_dir(spark, "tiles"), "conflicts")
    return tiles


def gfs_run_assembly(spark: SparkSession, root: str) -> DataFrame:
    """The 1 January 06:00 GFS run merged, named and ordered, stored as its own partition."""
    cells = _cells(spark, root, "gfs", datetime(2024, 1, 1, 6, tzinfo=UTC))
    result = plans.write_forecast_runs(cells, fresh_dir(spark, "nwp-runs"))
    set_aside(result.conflicts, fresh_dir(spark, "nwp-reports"), "conflicts")
    return result.assembled.select(
        "init_time", "step_hours", "step_index", "variable", "pressure_hpa", "level_index", "cell", "value"
    )


def icon_run_assembly(spark: SparkSession, root: str) -> DataFrame:
    """The first ICON run stacked, merged and located, stored as its own partition."""
    cells = _cells(spark, root, "icon_global", datetime(2024, 1, 1, tzinfo=UTC))
    rows, left_out = plans.icon_run(cells, read_table(spark, root, "grid_cells"), fresh_dir(spark, "nwp-runs"))
    reports = fresh_dir(spark, "nwp-reports")
    for name, part in left_out.items():
        set_aside(part, reports, name)
    return rows.select(
        "init_time", "step_hours", "variable", "pressure_hpa", "cell", "latitude", "longitude", "value"
    )


def write_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """Write every GFS run as its own partition, rewrite one run, and read the archive back."""
    cells = _cells(spark, root, "gfs")
    runs_root = fresh_dir(spark, "nwp-runs")
    plans.write_forecast_runs(cells, runs_root)
    rewrite = cells.where(F.col("init_time") == F.lit(datetime(2024, 1, 1, 6, tzinfo=UTC)))
    plans.write_forecast_runs(rewrite, runs_root)
    return plans.read_runs(spark, runs_root, "gfs").select(
        "init_time", "step_hours", "variable", "pressure_hpa", "cell", "value"
    )


def nwp_monthly_archive(spark: SparkSession, root: str) -> DataFrame:
    """January 2024 of GFS runs collected into one monthly archive window."""
    cells = _cells(spark, root, "gfs")
    return plans.nwp_monthly_archive(
        cells, fresh_dir(spark, "nwp-archive"), "gfs", datetime(2024, 1, 1, tzinfo=UTC)
    )


def _messages(spark: SparkSession, root: str, model: str) -> DataFrame:
    ensure_utc(spark)
    return messages.named_messages(read_table(spark, root, "decoded_fields").where(F.col("model") == model))


def regional_forecast_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every month of the GFS forecasts, archived for the United Kingdom, India and western Europe."""
    return plans.regional_archive(_messages(spark, root, "gfs"), fresh_dir(spark, "regions")).select(
        "area", "month_start", "init_time", "step_hours", "variable", "pressure_hpa", "latitude", "longitude", "value"
    )


def site_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Surface forecasts of every ICON-EU run at the grid point nearest to each solar system."""
    found = messages.site_forecasts(_messages(spark, root, "icon_eu"), read_table(spark, root, "pv_systems"))
    return found.drop("model").withColumn("value", F.col("value").cast("float"))


def pack_grid_tiles(spark: SparkSession, root: str) -> DataFrame:
    """ICON-EU fields packed into dense blocks of 37 steps, 21 rows and 18 columns."""
    return messages.pack_grid_tiles(_messages(spark, root, "icon_eu")).drop("model")


def site_nearest_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cell of the unstructured global grid nearest to each solar system."""
    ensure_utc(spark)
    work_dir(spark)
    sites = read_table(spark, root, "pv_systems").select("ss_id", "latitude_rounded", "longitude_rounded")
    return sphere.nearest_cells(sites, read_table(spark, root, "grid_cells"), "latitude_rounded", "longitude_rounded")


def regrid_global_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the unstructured global forecast on a regular grid of 4 degrees."""
    cells, grid = _cells(spark, root, "icon_global"), read_table(spark, root, "grid_cells")
    work_dir(spark)
    rows, _ = plans.icon_run(cells, grid, fresh_dir(spark, "nwp-runs"))
    return sphere.regrid(rows, grid, ["init_time", "step_hours", "variable", "pressure_hpa"])


def fleet_area_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Global forecasts around the solar fleet, one grid step beyond it, read from an archive that is stored by place."""
    merged = messages.merged_points(_messages(spark, root, "gfs")).where("not conflict")
    east = F.when(F.col("longitude") >= 180, F.col("longitude") - 360).otherwise(F.col("longitude"))
    points = merged.select(*messages.FIELD[1:], "y", "x", "latitude", east.alias("longitude"), F.col("value").cast("float").alias("value"))
    stored = fresh_dir(spark, "forecasts-by-place")
    places.store_by_place(points, stored)
    return places.read_area(spark, stored, places.fleet_area(read_table(spark, root, "pv_systems"), margin=4.0))


def forecast_skill_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the GFS forecasts were off per variable, pressure and lead time, against the later runs' starting values."""
    keys = [*fc.RUN, "step_hours", "variable", "pressure_hpa", "cell"]
    merged = fc.merge_values(fc.assembled_fields(_cells(spark, root, "gfs")), keys).where("not conflict")
    return skill.forecast_skill(merged, ["variable", "pressure_hpa"], ["cell"])


def solar_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Every known reading of the main owner with the newest ICON-EU forecast that was available when it was taken."""
    systems = read_table(spark, root, "pv_systems")
    readings = history.latest_values(read_table(spark, root, "pv_readings"), systems).where(F.col("generation_wh").isNotNull())
    fields = _messages(spark, root, "icon_eu")
    spots = messages.site_spots(fields, systems)
    weather = skill.weather_at_sites(messages.spot_forecasts(fields, spots), ["spot"])
    placed = readings.join(spots.select(*skill.SITE, "spot"), "ss_id")
    return skill.pair_with_forecasts(placed, weather, place=["spot"]).select(
        "period_mins", *skill.SITE, "datetime_GMT", "generation_wh", "init_time", "valid_time", "weather"
    )
