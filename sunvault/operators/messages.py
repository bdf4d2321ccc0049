"""Decoded forecast messages on regular grids: naming, merging, packing and reading at sites.

A message holds one field of one run and step as an array.  Providers issue some messages again under a new id, with
other gaps or revised values.  Points merge by the rule of :func:`sunvault.operators.forecast.merge_values`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunvault import specs
from sunvault.functions.pixels import nan_to_null
from sunvault.operators import forecast as fc

FIELD = ["model", "init_time", "step_hours", "variable", "pressure_hpa"]
GRID = ["ny", "nx", "lat_first", "lon_first", "dlat", "dlon"]
POINT = ["y", "x", "latitude", "longitude"]
SITE = ["ss_id", "latitude_rounded", "longitude_rounded"]
#: Parts into which the rows of one key are dealt where many rows share few keys.
PARTS = 64
#: Steps, rows and columns of a tile.
TILE = (37, 21, 18)


def named_messages(decoded: DataFrame) -> DataFrame:
    """Messages of the kept level types under the archive's field names, and whether each is ``truncated``.

    A file that holds one variable names it, since decoders call several of them alike; in files of all variables the
    names are made unambiguous and the decoder's ``unknown`` field is dropped.
    """
    shared = F.col("file_variable") == "all"
    level_type, short_name, step_type = specs.UNKNOWN_FIELD
    unknown = shared & (F.col("level_type") == level_type) & (F.col("short_name") == short_name) & (F.col("step_type") == step_type)
    kept = decoded.where(F.col("level_type").isin(*specs.KEPT_LEVEL_TYPES) & ~F.coalesce(unknown, F.lit(False)))
    return kept.select(
        "message_id",
        "model",
        F.col("time").alias("init_time"),
        "step_hours",
        F.when(shared, fc.qualified_name(variable="short_name")).otherwise(F.col("file_variable")).alias("variable"),
        F.when(F.col("level_type") == "isobaricInhPa", F.col("level")).alias("pressure_hpa"),
        *GRID,
        "values",
        (F.size("values") != F.col("ny") * F.col("nx")).alias("truncated"),
    )


def points(messages: DataFrame) -> DataFrame:
    """One row per grid point of whole messages; missing values are null."""
    each = messages.where(~F.col("truncated")).select(*FIELD, *GRID, F.posexplode("values").alias("i", "value"))
    placed = each.withColumn("y", F.floor(F.col("i") / F.col("nx")).cast("int")).withColumn("x", F.col("i") % F.col("nx"))
    return placed.select(
        *FIELD,
        "y",
        "x",
        (F.col("lat_first") + F.col("y") * F.col("dlat")).alias("latitude"),
        (F.col("lon_first") + F.col("x") * F.col("dlon")).alias("longitude"),
        nan_to_null("value").alias("value"),
    )


def merged_points(messages: DataFrame, point: list[str] = POINT) -> DataFrame:
    """Points merged per field and ``point``: the value, whether it is a ``conflict``, and the ``low`` and ``high`` value.

    Most fields are issued once.  Theirs are merged already, so only the points of fields issued again are shuffled.
    """
    whole = messages.where(~F.col("truncated"))
    again = (
        whole.groupBy(*FIELD)
        .agg(F.min("message_id").alias("_first"), F.max("message_id").alias("_last"))
        .where("_first != _last")
        .select(*[F.col(c).alias(f"_{c}") for c in FIELD])
    )
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FIELD])
    once = points(whole.join(again, same, "left_anti").dropDuplicates(["message_id"])).select(
        *FIELD, *point, "value", F.lit(False).alias("conflict"), F.col("value").alias("low"), F.col("value").alias("high")
    )
    return once.unionByName(fc.merge_values(points(whole.join(again, same, "left_semi")), [*FIELD, *point]))


def in_areas(rows: DataFrame, areas: dict[str, tuple[float, float, float, float]] = specs.FORECAST_AREAS) -> DataFrame:
    """Rows once per ``area`` that holds them, longitudes written from -180 up to 180."""
    east = F.when(F.col("longitude") >= 180, F.col("longitude") - 360).otherwise(F.col("longitude"))
    inside = [
        F.when(F.col("longitude").between(west, right) & F.col("latitude").between(south, north), F.lit(name))
        for name, (west, south, right, north) in areas.items()
    ]
    return rows.withColumn("longitude", east).withColumn("area", F.explode(F.array_compact(F.array(*inside))))


def pack_grid_tiles(messages: DataFrame) -> DataFrame:
    """Dense blocks of ``TILE`` steps, rows and columns with at least one point; gaps are null.

    Values lie in step, row, column order.  Rows are built first, then steps, then tiles, all within the
    partitions of one shuffle; a tile has at most 13,986 points.
    """
    steps, height, width = TILE
    merged = merged_points(messages, ["y", "x"]).where(~F.col("conflict"))
    blocks = [
        F.floor(F.col(axis) / size).cast("int").alias(name)
        for axis, size, name in (("step_hours", steps, "step_block"), ("y", height, "y_block"), ("x", width, "x_block"))
    ]
    tile = ["model", "init_time", "variable", "pressure_hpa", "step_block", "y_block", "x_block"]
    rows = merged.select(
        *tile[:4], *blocks, F.pmod("step_hours", F.lit(steps)).alias("s"), F.pmod("y", F.lit(height)).alias("r"),
        F.pmod("x", F.lit(width)).alias("c"), F.col("value").cast("float").alias("v"),
    ).repartition(*tile)

    def laid_out(df: DataFrame, keys: list[str], axis: str, size: int, empty: Column) -> DataFrame:
        parts = [F.coalesce(F.max(F.when(F.col(axis) == i, F.col("v"))), empty) for i in range(size)]
        return df.groupBy(*keys).agg(F.array(*parts).alias("v"))

    def gap(size: int) -> Column:
        return F.array_repeat(F.lit(None).cast("float"), size)

    lines = laid_out(rows, [*tile, "s", "r"], "c", width, F.lit(None).cast("float"))
    planes = laid_out(lines, [*tile, "s"], "r", height, gap(width)).withColumn("v", F.flatten("v"))
    return laid_out(planes, tile, "s", steps, gap(height * width)).select(*tile, F.flatten("v").alias("values"))


def unpack_grid_tiles(tiles: DataFrame) -> DataFrame:
    """The non-null values of tiles with their step, row and column."""
    steps, height, width = TILE
    i = F.col("i")
    return tiles.select("*", F.posexplode("values").alias("i", "value")).where(F.col("value").isNotNull()).select(
        "model", "init_time", "variable", "pressure_hpa",
        (F.col("step_block") * steps + F.floor(i / (height * width))).cast("int").alias("step_hours"),
        (F.col("y_block") * height + F.floor(i / width) % height).cast("int").alias("y"),
        (F.col("x_block") * width + i % width).cast("int").alias("x"),
        "value",
    )


def _nearest(at: str, first: str, step: str, count: str) -> Column:
    """Distance, coordinate and index of the grid line nearest to ``at``; ties go to the smaller coordinate."""
    below = F.coalesce(F.floor(F.try_divide(F.col(at) - F.col(first), F.col(step))), F.lit(0)).cast("int")

    def line(offset: int) -> Column:
        i = F.greatest(F.lit(0), F.least(F.col(count) - 1, below + offset))
        place = F.col(first) + i * F.col(step)
        return F.struct(F.abs(F.col(at) - place).alias("off"), place.alias("at"), i.alias("i"))

    return F.array_min(F.array(line(-1), line(0), line(1)))


def site_points(sites: DataFrame, grids: DataFrame, limit: float) -> DataFrame:
    """The point of each grid nearest to each site, at most ``limit`` degrees off on both axes.

    Sites meet the grids that cover their whole-degree square, and the point follows from the grid's first point and steps.
    """

    def squares(first: str, step: str, count: str) -> Column:
        last = F.col(first) + (F.col(count) - 1) * F.col(step)
        low, high = F.least(F.col(first), last) - limit, F.greatest(F.col(first), last) + limit
        return F.explode(F.sequence(F.floor(low), F.floor(high)))

    covered = grids.select(*GRID, squares("lat_first", "dlat", "ny").alias("_lat")).select(
        "*", squares("lon_first", "dlon", "nx").alias("_lon")
    )
    placed = sites.withColumn("_lat", F.floor("latitude_rounded")).withColumn("_lon", F.floor("longitude_rounded"))
    near = placed.join(covered, ["_lat", "_lon"]).select(
        *sites.columns,
        *GRID,
        _nearest("latitude_rounded", "lat_first", "dlat", "ny").alias("_y"),
        _nearest("longitude_rounded", "lon_first", "dlon", "nx").alias("_x"),
    )
    return near.where((F.col("_y.off") <= limit) & (F.col("_x.off") <= limit))


def _join_in_parts(few: DataFrame, many: DataFrame, keys: list[str], spread: list[str]) -> DataFrame:
    """Inner join on ``keys`` that many rows share, such as one grid for all messages.

    The rows of ``many`` are dealt to ``PARTS`` parts by their ``spread`` columns and ``few`` is repeated for each part, so that no
    task gets all rows of a key.  The repeats are sorted and merged, as they are too many to be broadcast.
    """
    part = F.pmod(F.xxhash64(*spread), F.lit(PARTS)).cast("int")
    repeated = few.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return repeated.hint("merge").join(many.withColumn("_part", part), [*keys, "_part"]).drop("_part")


def _surface(messages: DataFrame) -> DataFrame:
    return messages.where(~F.col("truncated") & F.col("pressure_hpa").isNull())


def site_spots(messages: DataFrame, systems: DataFrame, limit: float = 0.5) -> DataFrame:
    """Solar systems with the ``points`` nearest to them, one per grid and the best first, and their ``spot``.

    The nearest latitude counts first, then the nearest longitude.  Sites with the same points are at one spot, named after
    the first of them, and share every forecast.
    """
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in SITE[1:]]
    sites = systems.select(*SITE).where(known[0] & known[1]).distinct()
    near = site_points(sites, _surface(messages).select(*GRID).distinct(), limit)
    order = F.struct("_y.off", F.col("_x.off").alias("off_x"), "_y.at", F.col("_x.at").alias("at_x"), "_y.i", F.col("_x.i").alias("i_x"), *GRID)
    places = F.transform(F.sort_array(F.collect_list(order)), lambda p: F.struct(
        p["at"].alias("latitude"), p["at_x"].alias("longitude"), p["i"].alias("y"), p["i_x"].alias("x"), *[p[c].alias(c) for c in GRID]
    ))
    spot = F.min(F.struct(*SITE)).over(Window.partitionBy("points"))
    return near.groupBy(*SITE).agg(places.alias("points")).withColumn("spot", spot)


def spot_forecasts(messages: DataFrame, spots: DataFrame) -> DataFrame:
    """Every field off pressure levels at each spot of :func:`site_spots`, from the best point that the field has.

    Only the values of those points are read from a message.  Conflicting values give null.
    """

    def place(p: Column) -> Column:
        return F.struct(*[p[c] for c in POINT])

    # Grids may share a point; its values merge, so it has one rank.
    rank = F.array_position(F.transform("points", place), place(F.col("_point")))
    wanted = spots.select("spot", "points").distinct().select("spot", "points", F.explode("points").alias("_point")).select(
        "spot", "_point.*", rank.alias("_rank")
    )
    field = ["spot", *FIELD[:4]]
    found = _join_in_parts(wanted, _surface(messages).select(*FIELD[:4], *GRID, "values"), GRID, FIELD[:4]).select(
        *field, "_rank", "latitude", "longitude", F.get("values", F.col("y") * F.col("nx") + F.col("x")).alias("value")
    )
    merged = fc.merge_values(found, [*field, "_rank", "latitude", "longitude"])
    best = merged.groupBy(*field).agg(F.min_by(F.struct("latitude", "longitude", "value"), "_rank").alias("_best"))
    return best.select(
        "spot",
        *FIELD[:3],
        (F.col("init_time") + F.make_dt_interval(F.lit(0), F.col("step_hours"))).alias("valid_time"),
        "variable",
        "_best.*",
    )


def site_forecasts(messages: DataFrame, systems: DataFrame, limit: float = 0.5) -> DataFrame:
    """Every field off pressure levels at the grid point nearest to each solar system.

    Fields are read and merged once per spot.  What the sites of a spot share is handed to them in the last step, whose
    rows, one per site and field, are not moved again.
    """
    spots = site_spots(messages, systems, limit)
    forecasts = spot_forecasts(messages, spots)
    return _join_in_parts(spots.select(*SITE, "spot"), forecasts, ["spot"], FIELD[:4]).select(*SITE, *forecasts.columns[1:])
