"""Satellite catalogue and image operators.

Images arrive as one row per product and channel with a row-major pixel array.
Most operators work on the long pixel table made by :func:`explode_grid`; the
per-pixel work is native column arithmetic inside whole-stage code generation.
Operators that need only part of an image (a region, a crop rectangle) explode
only that part (:func:`explode_ranges`), and what depends only on an image's
geometry (pixel positions, crop rectangles) is computed once per geometry.
"""

from __future__ import annotations

from datetime import datetime

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sunvault import specs
from sunvault.functions import geo, pixels, timeops

PIXEL_COLUMNS = ["product_id", "channel", "y", "x", "x_geostationary", "y_geostationary", "value"]


# --- Catalogue -----------------------------------------------------------------------------


def distinct_products(products: DataFrame) -> DataFrame:
    """One row per product; repeated catalogue rows are exact copies.

    A hash aggregate over whole rows (partial aggregation removes copies before
    the shuffle); keying on ``product_id`` alone would need a sort-based
    aggregate to carry the entry list along.
    """
    return products.distinct()


def with_scan_time(products: DataFrame) -> DataFrame:
    """Add ``scan_time``: the scan end rounded to five minutes, the archive key of a scan."""
    return products.withColumn("scan_time", timeops.round_to_five_minutes("sensing_end"))


def ordinal(df: DataFrame, order_cols: list[str], bucket: Column, name: str = "position") -> DataFrame:
    """1-based position of each row in ``order_cols`` order, computed without one global task.

    ``bucket`` must be monotone in the order (for example the day of a time).
    Rows are numbered within their bucket; each bucket's offset is the running
    count of the buckets before it, from a table with one row per bucket.
    """
    b = df.withColumn("_bucket", bucket)
    local = b.withColumn("_r", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_bucket", "_off")
    return (
        local.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_off") + F.col("_r")).cast("int"))
        .drop("_bucket", "_r", "_off")
    )


def search_products(products: DataFrame, collection: str, start: datetime, end: datetime) -> DataFrame:
    """One collection's products sensed in ``[start, end)``, numbered by sensing start."""
    found = distinct_products(
        products.where(
            (F.col("collection") == collection)
            & (F.col("sensing_start") >= F.lit(start))
            & (F.col("sensing_start") < F.lit(end))
        )
    )
    return ordinal(found, ["sensing_start", "product_id"], F.date_trunc("day", "sensing_start"))


def pick_payload(products: DataFrame, suffix: str = specs.PAYLOAD_SUFFIX) -> DataFrame:
    """Accept a product only when exactly one entry ends in ``suffix`` (case-sensitive)."""
    found = F.filter("entries", lambda e: e.endswith(suffix))
    n = F.size(found)
    return products.withColumns({
        "accepted": n == 1,
        "payload": F.when(n == 1, F.element_at(found, 1)),
        "reason": F.when(n == 0, "none").when(n > 1, "several"),
    })


def new_scans(candidates: DataFrame, archived_times: DataFrame) -> DataFrame:
    """Candidates whose ``scan_time`` is not archived yet (the same key on both sides)."""
    return candidates.join(archived_times.select("scan_time").distinct(), "scan_time", "left_anti")


def scan_coverage(products: DataFrame, months: list[datetime],
                  satellites: dict[str, specs.Satellite] = specs.SATELLITES) -> DataFrame:
    """Scans found per satellite and calendar month against the count the cadence implies."""
    spark = products.sparkSession
    cal = spark.createDataFrame(
        [
            (s.name, m, int((m + relativedelta(months=1) - m).total_seconds() // 60) // s.cadence_mins)
            for s in satellites.values()
            for m in months
        ],
        "satellite string, month_start timestamp, expected bigint",
    )
    found = (
        products.select("satellite", "product_id", timeops.calendar_month("sensing_start").alias("month_start"))
        .groupBy("satellite", "month_start")
        .agg(F.countDistinct("product_id").alias("found"))
    )
    return (
        cal.join(found, ["satellite", "month_start"], "left")
        .withColumn("found", F.coalesce("found", F.lit(0)).cast("long"))
        .withColumn("missing", F.col("expected") - F.col("found"))
        .select("satellite", "month_start", "found", "expected", "missing")
    )


# --- Images ------------------------------------------------------------------------------------


IMAGE_COLUMNS = [
    "product_id", "satellite", "channel", "end_time", "ny", "nx", "x_first", "y_first", "dx", "dy", "pixels",
]


def distinct_images(images: DataFrame) -> DataFrame:
    """One row per (product, channel), hash-partitioned by product.

    Repeated rows are exact copies, so the two keys tell them apart and no pixel
    array is hashed or compared.  Arrays are shuffled once, to their product;
    removing copies and every later step keyed by product (exploding pixels,
    aligning a scan's channels, per-image statistics) then runs in place.
    A product holds at most one image per channel after this, so no partition
    key is hot.
    """
    return images.select(*IMAGE_COLUMNS).repartition("product_id").dropDuplicates(["product_id", "channel"])


def image_attributes(images: DataFrame) -> DataFrame:
    """Distinct ``(product_id, channel, key, value)`` decoder attributes of every image."""
    return images.select("product_id", "channel", F.explode("attrs").alias("key", "value")).distinct()


def image_rejects(images: DataFrame) -> DataFrame:
    """Images whose pixel array does not hold ``ny * nx`` values, with the reason."""
    return images.where(F.size("pixels") != F.col("ny") * F.col("nx")).select(
        "product_id", "channel", F.lit("wrong_array_size").alias("reason")
    )


def valid_images(images: DataFrame) -> DataFrame:
    """Images whose pixel array holds exactly ``ny * nx`` values."""
    return images.where(F.size("pixels") == F.col("ny") * F.col("nx"))


def explode_grid(images: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per pixel of each valid image with its grid position and projection metres.

    Pixel ``k`` is row ``k div nx`` and column ``k mod nx``; NaN and null become null.
    """
    keep = keep or []
    exploded = valid_images(images).select(
        "product_id", "channel", "nx", "x_first", "y_first", "dx", "dy", *keep,
        F.posexplode("pixels").alias("_k", "_v"),
    )
    y = (F.col("_k") / F.col("nx")).cast("int")
    x = (F.col("_k") % F.col("nx")).cast("int")
    return exploded.select(
        "product_id",
        "channel",
        y.alias("y"),
        x.alias("x"),
        (F.col("x_first") + x * F.col("dx")).alias("x_geostationary"),
        (F.col("y_first") + y * F.col("dy")).alias("y_geostationary"),
        pixels.nan_to_null("_v").alias("value"),
        *keep,
    )


def _index_range(lo: float, hi: float, first: str, step: str, size: str) -> tuple[Column, Column]:
    """Index range (with one index of margin) whose coordinates may fall in ``[lo, hi]``.

    A zero step gives null quotients, and ``greatest``/``least`` then fall back
    to the whole axis.
    """
    a = F.try_divide(F.lit(lo) - F.col(first), F.col(step))
    b = F.try_divide(F.lit(hi) - F.col(first), F.col(step))
    start = F.greatest(F.floor(F.least(a, b)) - 1, F.lit(0)).cast("int")
    end = F.least(F.ceil(F.greatest(a, b)) + 1, F.col(size) - 1).cast("int")
    return start, end


def explode_ranges(ranged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Pixel rows of the index rectangle ``[_y0, _y1] x [_x0, _x1]`` of each image row.

    Each image row yields one row per image row of the rectangle (a ``sequence``),
    then one pixel per element of the matching slice of the flat pixel array, so
    nothing outside the rectangle is exploded.  Empty rectangles yield nothing.
    """
    keep = keep or []
    valid = ranged.where((F.col("_x0") <= F.col("_x1")) & (F.col("_y0") <= F.col("_y1")))
    rows = valid.select(
        "product_id", "channel", "nx", "x_first", "y_first", "dx", "dy", "pixels", "_x0", "_x1", *keep,
        F.explode(F.sequence("_y0", "_y1")).alias("y"),
    )
    cells = rows.select(
        "product_id", "channel", "x_first", "y_first", "dx", "dy", "y", "_x0", *keep,
        F.posexplode(
            F.slice("pixels", F.col("y") * F.col("nx") + F.col("_x0") + 1, F.col("_x1") - F.col("_x0") + 1)
        ).alias("_i", "_v"),
    )
    x = (F.col("_x0") + F.col("_i")).cast("int")
    y = F.col("y").cast("int")
    return cells.select(
        "product_id",
        "channel",
        y.alias("y"),
        x.alias("x"),
        (F.col("x_first") + x * F.col("dx")).alias("x_geostationary"),
        (F.col("y_first") + y * F.col("dy")).alias("y_geostationary"),
        pixels.nan_to_null("_v").alias("value"),
        *keep,
    )


def explode_region(images: DataFrame, x_bounds: tuple[float, float], y_bounds: tuple[float, float],
                   keep: list[str] | None = None) -> DataFrame:
    """Pixel rows of valid images inside a projection-metre box, bounds inclusive.

    Only the rows and column slice of each image that can reach the box are
    exploded; the exact coordinate test then runs on those pixels.  On a
    full-disk scan a regional box is a fraction of a percent of the pixels, so
    this does that much less work than exploding the whole image.
    """
    keep = keep or []
    (x_lo, x_hi), (y_lo, y_hi) = sorted(x_bounds), sorted(y_bounds)
    x0, x1 = _index_range(x_lo, x_hi, "x_first", "dx", "nx")
    y0, y1 = _index_range(y_lo, y_hi, "y_first", "dy", "ny")
    ranged = valid_images(images).select(
        "product_id", "channel", "nx", "x_first", "y_first", "dx", "dy", "pixels", *keep,
        x0.alias("_x0"), x1.alias("_x1"), y0.alias("_y0"), y1.alias("_y1"),
    )
    out = explode_ranges(ranged, keep)
    return out.where(
        F.col("x_geostationary").between(x_lo, x_hi) & F.col("y_geostationary").between(y_lo, y_hi)
    )


def in_roi(x_col: str = "x_geostationary", y_col: str = "y_geostationary") -> Column:
    """Inside the validation region, bounds inclusive, whatever their order."""
    (x1, x2), (y1, y2) = specs.ROI_X, specs.ROI_Y
    return F.col(x_col).between(min(x1, x2), max(x1, x2)) & F.col(y_col).between(min(y1, y2), max(y1, y2))


def select_roi(pixel_rows: DataFrame) -> DataFrame:
    """Pixel rows inside the validation region, bounds inclusive."""
    return pixel_rows.where(in_roi())


def rescale_channels(pixel_rows: DataFrame) -> DataFrame:
    """Pixel rows rescaled to [0, 1] with their channel's bounds (see :func:`pixels.rescale`)."""
    return pixel_rows.withColumn("value", pixels.rescale("channel", "value"))


def quantize_half(pixel_rows: DataFrame) -> DataFrame:
    """Pixel rows rounded to the nearest binary16 value (see :func:`pixels.quantize_half`)."""
    return pixel_rows.withColumn("value", pixels.quantize_half("value"))


def image_null_fraction(images: DataFrame) -> DataFrame:
    """Share of missing pixels inside the validation region for every image.

    ``nulls_per_x`` divides by the number of region columns instead of pixels,
    the figure older reports used.  One partial-then-final aggregation per image.
    """
    rows = explode_region(images, specs.ROI_X, specs.ROI_Y, keep=["satellite", "end_time"])
    return (
        rows.groupBy("product_id", "channel")
        .agg(
            F.first("satellite").alias("satellite"),
            F.first("end_time").alias("end_time"),
            F.count(F.lit(1)).alias("pixels"),
            F.count_if(F.col("value").isNull()).alias("missing"),
            F.countDistinct("x").alias("_columns"),
        )
        .select(
            "product_id",
            "channel",
            "satellite",
            timeops.round_to_five_minutes("end_time").alias("scan_time"),
            "pixels",
            "missing",
            (F.col("missing") / F.col("pixels")).alias("null_fraction"),
            (F.col("missing") / F.col("_columns")).alias("nulls_per_x"),
        )
    )


def quality_summary(fractions: DataFrame, limit: float = specs.NULL_FRACTION_LIMIT) -> DataFrame:
    """Images, and images strictly above ``limit`` missing, per satellite and calendar month."""
    return (
        fractions.groupBy("satellite", timeops.calendar_month("scan_time").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("images"),
            F.count_if(F.col("null_fraction") > limit).alias("failing"),
        )
        .withColumn("failing_share", F.col("failing") / F.col("images"))
    )


def dense_channels(images: DataFrame, channels: tuple[str, ...]) -> DataFrame:
    """One row per scan, pixel position and declared channel; absent channels give null.

    The image rows of a scan's channels meet in one group, which holds at most one
    strip of pixels per channel; each group then explodes once.  Positions reach as
    far as the widest of these strips, whose geometry places them.
    """
    strips = valid_images(images.where(F.col("channel").isin(*channels))).select(
        "product_id", "channel", "nx", "x_first", "y_first", "dx", "dy", "pixels",
        F.explode(F.sequence(F.lit(0), F.col("ny") - 1)).alias("y"),
    ).where("nx > 0").select(
        "product_id", "y",
        F.struct("nx", "x_first", "dx", (F.col("y_first") + F.col("y") * F.col("dy")).alias("yg")).alias("_grid"),
        F.struct("channel", F.slice("pixels", F.col("y") * F.col("nx") + 1, F.col("nx")).alias("strip")).alias("_s"),
    )
    rows = strips.groupBy("product_id", "y").agg(F.max("_grid").alias("_g"), F.map_from_entries(F.collect_list("_s")).alias("_m"))
    cells = rows.select(
        "product_id", "y", "_g", *[F.col("_m")[c].alias(f"_c{i}") for i, c in enumerate(channels)],
    ).select("*", F.explode(F.sequence(F.lit(0), F.col("_g.nx") - 1)).alias("x"))
    long = F.array(*[
        F.struct(F.lit(c).alias("channel"), F.lit(i).alias("channel_index"), F.get(f"_c{i}", F.col("x")).alias("value"))
        for i, c in enumerate(channels)
    ])
    return cells.select(
        "product_id", "y", "x",
        (F.col("_g.x_first") + F.col("x") * F.col("_g.dx")).alias("x_geostationary"), F.col("_g.yg").alias("y_geostationary"),
        F.inline(long),
    ).withColumn("value", pixels.nan_to_null("value"))


def stack_channels(wide: DataFrame, channels: tuple[str, ...], keys: list[str]) -> DataFrame:
    """Unpivot one value column per channel into a ``channel`` axis, keeping nulls."""
    return wide.unpivot(keys, list(channels), "channel", "value")


GEOMETRY = ["satellite", "ny", "nx", "x_first", "y_first", "dx", "dy"]


def geometry_cells(images: DataFrame) -> DataFrame:
    """Every pixel position (``_gy``, ``_gx``) of each distinct image geometry.

    There are few geometries but each may have millions of pixels, so their image rows are dealt out before
    the columns are exploded.
    """
    rows = valid_images(images).select(*GEOMETRY).distinct().where("nx > 0 and ny > 0").select(
        *GEOMETRY, F.explode(F.sequence(F.lit(0), F.col("ny") - 1)).alias("_gy")
    )
    return rows.repartition(*GEOMETRY, "_gy").select("*", F.explode(F.sequence(F.lit(0), F.col("nx") - 1)).alias("_gx"))


def crop_bbox(images: DataFrame, area: str) -> DataFrame:
    """Crop each valid image to the smallest pixel rectangle covering a named lon/lat box.

    ``RSS`` means no crop; an unknown name is an error.  Which pixels fall in
    the box depends only on an image's geometry (satellite, grid size, origin
    and step), so longitudes and latitudes are computed once per distinct
    geometry, giving one small rectangle per geometry; each image then explodes
    only its rectangle.  Off-disk pixels are never inside; an image whose
    geometry has no pixel inside yields nothing.
    """
    if area not in specs.AREAS:
        raise ValueError(f"unknown area {area!r}")
    box = specs.AREAS[area]
    valid = valid_images(images)
    if box is None:
        return explode_grid(valid)
    min_lon, min_lat, max_lon, max_lat = box
    grid = geometry_cells(valid).withColumns({
        "_xg": F.col("x_first") + F.col("_gx") * F.col("dx"),
        "_yg": F.col("y_first") + F.col("_gy") * F.col("dy"),
    })
    located = geo.with_geos_lonlat(grid, "_xg", "_yg", geo.sub_longitude("satellite"), "_lon", "_lat")
    # The in-box test feeds conditional aggregates rather than a filter: a filter
    # would be pushed below the projection and inline the whole formula into it.
    located = located.withColumn(
        "_in", F.coalesce(F.col("_lon").between(min_lon, max_lon) & F.col("_lat").between(min_lat, max_lat), F.lit(False))
    )
    y_in, x_in = F.when(F.col("_in"), F.col("_gy")), F.when(F.col("_in"), F.col("_gx"))
    rectangles = located.groupBy(*GEOMETRY).agg(
        F.min(y_in).alias("_y0"), F.max(y_in).alias("_y1"), F.min(x_in).alias("_x0"), F.max(x_in).alias("_x1")
    ).where(F.col("_y0").isNotNull())
    ranged = valid.join(F.broadcast(rectangles), GEOMETRY)
    return explode_ranges(ranged, ["satellite"])


def pixel_lonlat(images: DataFrame) -> DataFrame:
    """Longitude and latitude of each distinct pixel centre of each satellite.

    Pixel centres depend only on image geometry, so each distinct geometry's
    grid is generated once (not every image's pixels) before the centres are
    de-duplicated and located.
    """
    centres = geometry_cells(images).select(
        "satellite",
        (F.col("x_first") + F.col("_gx") * F.col("dx")).alias("x_geostationary"),
        (F.col("y_first") + F.col("_gy") * F.col("dy")).alias("y_geostationary"),
    ).distinct()
    return geo.with_geos_lonlat(centres, "x_geostationary", "y_geostationary", geo.sub_longitude("satellite"))


def flatten_channel_attrs(images: DataFrame, products: DataFrame) -> DataFrame:
    """One attribute map per product: ``{channel}_{key}`` for every image, plus ``end_time``.

    Reader attributes (``area``, ``_satpy_id``) are left out.  ``end_time`` is the
    product's rounded scan time.  A product's map has at most channels x keys
    entries, so collecting it per product is bounded.
    """
    entries = image_attributes(images).select(
        "product_id", "channel", F.col("key").alias("_k"), F.col("value").alias("_v")
    ).where(~F.col("_k").isin(*specs.DROPPED_ATTRS))
    collected = entries.groupBy("product_id").agg(
        F.collect_list(F.struct(F.concat_ws("_", "channel", "_k").alias("key"), F.col("_v").alias("value"))).alias("_e")
    )
    # Every product with an image gets a row, even one whose images carry no kept attribute.
    per_product = images.select("product_id").distinct().join(collected, "product_id", "left").withColumn(
        "_e", F.coalesce("_e", F.array().cast("array<struct<key:string,value:string>>"))
    )
    times = with_scan_time(distinct_products(products)).select(
        "product_id", F.date_format("scan_time", "yyyy-MM-dd HH:mm:ss").alias("_t")
    )
    with_time = per_product.join(times, "product_id", "left")
    all_entries = F.when(
        F.col("_t").isNotNull(),
        F.array_union(F.col("_e"), F.array(F.struct(F.lit("end_time").alias("key"), F.col("_t").alias("value")))),
    ).otherwise(F.col("_e"))
    return with_time.select("product_id", F.map_from_entries(F.array_sort(all_entries)).alias("attrs"))


def serialize_attrs(images: DataFrame) -> DataFrame:
    """Storable text for typed image metadata.

    Decoder attributes arrive as text; known typed ones are normalised:
    booleans become ``True``/``False``, the scan end an ISO 8601 time and the
    image geometry (a nested record) JSON.  One map per image, collected from
    at most one entry per attribute.
    """
    text = image_attributes(images).select(
        "product_id", "channel", "key",
        F.when(F.lower("value").isin("true", "false"), F.initcap(F.lower("value"))).otherwise(F.col("value")).alias("value"),
    ).where(~F.col("key").isin("end_time", "geometry"))
    headers = images.select("product_id", "channel", "end_time", "ny", "nx", "x_first", "y_first", "dx", "dy").distinct()
    typed = headers.select(
        "product_id", "channel",
        F.inline(F.array(
            F.struct(F.lit("end_time").alias("key"),
                     F.date_format("end_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("value")),
            F.struct(F.lit("geometry").alias("key"),
                     F.to_json(F.struct("ny", "nx", "x_first", "y_first", "dx", "dy")).alias("value")),
        )),
    )
    return text.unionByName(typed).groupBy("product_id", "channel").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias("attrs")
    )


def storable(name: str, kind: T.DataType) -> Column:
    """A typed column as text: ``True`` or ``False``, ISO 8601 times with a fraction only if they have one, JSON for nested values."""
    value = F.col(name)
    if isinstance(kind, T.BooleanType):
        return F.when(value, "True").when(~value, "False")
    if isinstance(kind, T.TimestampType | T.TimestampNTZType):
        whole = value == F.date_trunc("second", value)
        return F.when(whole, F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    if isinstance(kind, T.MapType | T.StructType | T.ArrayType):
        return F.to_json(value)
    return value.cast("string")


def serialize_metadata(metadata: DataFrame, keys: tuple[str, ...] = ("product_id", "channel")) -> DataFrame:
    """Every column of typed ``metadata`` besides ``keys`` as text, in one map per row; nulls have no entry and copies are dropped."""
    fields = [f for f in metadata.schema if f.name not in keys]
    entries = F.array(*[F.struct(F.lit(f.name).alias("key"), storable(f.name, f.dataType).alias("value")) for f in fields])
    # Maps can't be compared, their entries can: copies go before the map is made.
    rows = metadata.select(*keys, F.filter(entries, lambda e: e["value"].isNotNull()).alias("entries")).distinct()
    return rows.select(*keys, F.map_from_entries("entries").alias("attrs"))


def merge_attrs(texts: DataFrame, typed: DataFrame) -> DataFrame:
    """One map per image from both; of a key in both, the typed value counts."""
    none = F.create_map().cast("map<string,string>")
    both = texts.join(typed.withColumnRenamed("attrs", "_typed"), ["product_id", "channel"], "full")
    known = F.coalesce("_typed", none)
    rest = F.map_filter(F.coalesce("attrs", none), lambda k, _: ~F.map_contains_key(known, k))
    return both.select("product_id", "channel", F.map_concat(rest, known).alias("attrs"))


def _nearest_index(at: Column, grid: str, first: str, step: str, size: str) -> Column:
    """Index on a regular axis whose coordinate is nearest to ``at``; of two as near, the smaller."""
    first, step, last = F.col(f"{grid}.{first}"), F.col(f"{grid}.{step}"), F.col(f"{grid}.{size}") - 1
    below = F.coalesce(F.floor(F.try_divide(at - first, step)), F.lit(0))
    low = F.greatest(F.least(below, last), F.lit(0)).cast("int")
    high = F.least(low + 1, last)
    return F.when(F.abs(first + high * step - at) < F.abs(first + low * step - at), high).otherwise(low)


def resample_nearest(images: DataFrame, source_channel: str, target_channels: tuple[str, ...],
                     radius: float) -> DataFrame:
    """Nearest source pixel within ``radius`` metres for every target pixel position.

    Both grids are regular, so the source row and column follow from a target's
    coordinates; only image headers are joined, never pixels.  The target grid is the
    largest of the product's target images.  Ties go to the smaller source row, then column.
    """
    grid = F.struct("ny", "nx", "x_first", "y_first", "dx", "dy")
    valid = valid_images(images).where("nx > 0 and ny > 0")
    targets = valid.where(F.col("channel").isin(*target_channels)).groupBy("product_id").agg(F.max(grid).alias("t"))
    sources = valid.where(F.col("channel") == source_channel).select("product_id", grid.alias("s"), "pixels")
    rows = sources.join(targets, "product_id").select("*", F.explode(F.sequence(F.lit(0), F.col("t.ny") - 1)).alias("y"))
    rows = rows.withColumn("ty", F.col("t.y_first") + F.col("y") * F.col("t.dy"))
    rows = rows.withColumn("sy", _nearest_index(F.col("ty"), "s", "y_first", "dy", "ny")).select(
        "product_id", "s", "t", "y", (F.col("s.y_first") + F.col("sy") * F.col("s.dy") - F.col("ty")).alias("off_y"),
        F.slice("pixels", F.col("sy") * F.col("s.nx") + 1, F.col("s.nx")).alias("strip"),
    )
    cells = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("t.nx") - 1)).alias("x"))
    cells = cells.withColumn("tx", F.col("t.x_first") + F.col("x") * F.col("t.dx"))
    cells = cells.withColumn("sx", _nearest_index(F.col("tx"), "s", "x_first", "dx", "nx"))
    off_x = F.col("s.x_first") + F.col("sx") * F.col("s.dx") - F.col("tx")
    near = off_x * off_x + F.col("off_y") * F.col("off_y") <= float(radius) ** 2
    return cells.select("product_id", "y", "x", F.when(near, pixels.nan_to_null(F.get("strip", F.col("sx")))).alias("value"))
