"""Nearest neighbours on the sphere, and forecasts put from an unstructured onto a regular grid."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def _place(latitude: str, longitude: str) -> list[Column]:
    """Cartesian coordinates on a sphere of radius 1: they know no date line and no poles."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [(F.cos(lat) * F.cos(lon)).alias("_x"), (F.cos(lat) * F.sin(lon)).alias("_y"), F.sin(lat).alias("_z")]


def _known(latitude: str, longitude: str) -> Column:
    lat, lon = F.col(latitude), F.col(longitude)
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def nearest_cells(points: DataFrame, cells: DataFrame, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """Add the nearest cell of ``cells`` (``cell``, ``latitude``, ``longitude``) and its ``distance_km`` to each distinct point.

    Space is cut into cubes, at first about as wide as a few cells.  A point meets the cells of its own and the 26 cubes around, so a cell found within
    one width is certainly the nearest.  Points without one go on with cubes four times as wide.  Of cells as near to a
    millimetre, the smallest counts.  Points and cells without a position are left out; there is no result without cells.
    """
    columns = points.columns
    open_points = points.where(_known(latitude, longitude)).distinct().select("*", *_place(latitude, longitude)).checkpoint()
    placed = cells.where(_known("latitude", "longitude")).select("cell", *[c.alias(f"_c{i}") for i, c in enumerate(_place("latitude", "longitude"))]).checkpoint()
    count = placed.count()
    width = min(4 * math.sqrt(4 * math.pi / max(count, 1)), 2.0)
    found: DataFrame | None = None
    while count:
        cubes = [F.floor(F.col(c) / width).alias(f"_q{i}") for i, c in enumerate(("_c0", "_c1", "_c2"))]
        around = F.sequence(F.lit(-1), F.lit(1))
        near = open_points.select("*", F.explode(around).alias("_i")).select("*", F.explode(around).alias("_j")).select("*", F.explode(around).alias("_k"))
        sought = [(F.floor(F.col(c) / width) + F.col(o)).alias(f"_q{i}") for i, (c, o) in enumerate((("_x", "_i"), ("_y", "_j"), ("_z", "_k")))]
        chord = F.sqrt(F.pow(F.col("_x") - F.col("_c0"), 2) + F.pow(F.col("_y") - F.col("_c1"), 2) + F.pow(F.col("_z") - F.col("_c2"), 2))
        arc = 2 * EARTH_KM * F.asin(F.least(chord / 2, F.lit(1.0)))
        met = near.select(*columns, "_x", "_y", "_z", *sought).join(placed.select("*", *cubes), ["_q0", "_q1", "_q2"]).select(
            *columns, "_x", "_y", "_z", F.struct(F.round(arc, 6).alias("mm"), "cell", arc.alias("km"), chord.alias("chord")).alias("_n")
        )
        last = width >= 2.0
        best = met.groupBy(*columns, "_x", "_y", "_z").agg(F.min("_n").alias("_n")).where(F.lit(last) | (F.col("_n.chord") < width * 0.999)).checkpoint()
        found = best if found is None else found.unionByName(best)
        if last:
            break
        same = [open_points[c].eqNullSafe(best[c]) for c in columns]
        open_points = open_points.join(best, same, "left_anti").checkpoint()
        if open_points.isEmpty():
            break
        width = min(4 * width, 2.0)
    if found is None:
        return open_points.select(*columns, F.lit(None).cast("bigint").alias("cell"), F.lit(None).cast("double").alias("distance_km")).limit(0)
    return found.select(*columns, F.col("_n.cell").alias("cell"), F.col("_n.km").alias("distance_km"))


def regular_grid(cells: DataFrame, rows: int, columns: int) -> DataFrame:
    """Points of a grid from the north pole down and from Greenwich east, the last row at the south pole: ``r``, ``c``, ``latitude``, ``longitude``."""
    lines = cells.sparkSession.range(rows).select(F.col("id").cast("int").alias("r"), F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("c"))
    return lines.select("r", "c", (90 - F.col("r") * (180.0 / (rows - 1))).alias("latitude"), (F.col("c") * (360.0 / columns)).alias("longitude"))


def regrid(values: DataFrame, cells: DataFrame, field: list[str], rows: int = 46, columns: int = 90) -> DataFrame:
    """Each field's values at the points of a regular grid, row by row, each taken from the cell nearest to the point.

    A point is null where its nearest cell has no value.  ``values`` has one row at most per ``field`` and ``cell``.
    Only cells that are nearest to some point are shuffled; a cell that serves many points travels once per row of the grid.
    """
    nearest = nearest_cells(regular_grid(cells, rows, columns), cells).select("cell", "r", "c")
    served = nearest.groupBy("cell", "r").agg(F.collect_set("c").alias("at"))
    # Every field keeps a row, also if none of its cells is nearest to a point.
    placed = values.select(*field, "cell", F.col("value").cast("float").alias("v")).join(F.broadcast(served), "cell", "left")
    line = placed.groupBy(*field, "r").agg(*[F.max(F.when(F.array_contains("at", c), F.col("v"))).alias(f"v{c}") for c in range(columns)])
    lines = line.select(*field, "r", F.array(*[f"v{c}" for c in range(columns)]).alias("line"))
    gap = F.array_repeat(F.lit(None).cast("float"), columns)
    parts = [F.coalesce(F.max(F.when(F.col("r") == r, F.col("line"))), gap) for r in range(rows)]
    return lines.groupBy(*field).agg(F.flatten(F.array(*parts)).alias("values"))
