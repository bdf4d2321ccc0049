"""Satellite jobs over a data folder ``root`` holding the raw catalogue and image tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunvault import specs
from sunvault.functions import timeops
from sunvault.operators import satellite as sat
from sunvault.plans import blocks as block_plans
from sunvault.plans import satellite as plans
from sunvault.session import ensure_utc, fresh_dir
from sunvault.sources.archive import set_aside
from sunvault.sources.tables import read_table

UTC = timezone.utc
JANUARY = (datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 2, 1, tzinfo=UTC))
FEBRUARY = (datetime(2024, 2, 1, tzinfo=UTC), datetime(2024, 3, 1, tzinfo=UTC))
REPORT_MONTHS = [datetime(2024, m, 1, tzinfo=UTC) for m in (1, 2, 3)]


def _products(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "sat_products")


def _images(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "sat_images")


def _pixels(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    return sat.explode_grid(sat.distinct_images(_images(spark, root)), keep=keep)


def search_products(spark: SparkSession, root: str) -> DataFrame:
    """The RSS collection's scans sensed in January 2024, numbered by sensing start."""
    found = sat.search_products(_products(spark, root), "msg-rss-native", *JANUARY)
    return found.select("product_id", "position", "sensing_start", "sensing_end", "entries")


def pick_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every product, accepted only with exactly one native payload entry."""
    picked = sat.pick_payload(sat.distinct_products(_products(spark, root)))
    return picked.select("product_id", "accepted", "payload", "reason")


def round_scan_time(spark: SparkSession, root: str) -> DataFrame:
    """The archive key of every scan: its end rounded to five minutes, ties to even."""
    products = sat.with_scan_time(sat.distinct_products(_products(spark, root)))
    return products.select("product_id", "satellite", "sensing_end", "scan_time")


def scan_time_from_name(spark: SparkSession, root: str) -> DataFrame:
    """The scan time encoded in every file name of every product."""
    entries = _products(spark, root).select("product_id", F.explode("entries").alias("entry")).distinct()
    return entries.withColumn("name_time", timeops.scan_time_from_name("entry"))


def new_scans(spark: SparkSession, root: str) -> DataFrame:
    """RSS scans of January 2024 not yet archived, with the archive standing for scans before the 15th."""
    products = sat.with_scan_time(
        sat.distinct_products(_products(spark, root).where(F.col("satellite") == "rss"))
    )
    archived = products.where(F.col("sensing_start") < F.lit(datetime(2024, 1, 15, tzinfo=UTC)))
    candidates = products.where(
        (F.col("sensing_start") >= F.lit(JANUARY[0])) & (F.col("sensing_start") < F.lit(JANUARY[1]))
    )
    return sat.new_scans(candidates, archived).select("product_id", "scan_time")


def scan_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Scans found per satellite and month (January to March 2024) against the cadence."""
    return sat.scan_coverage(_products(spark, root), REPORT_MONTHS)


def explode_grid(spark: SparkSession, root: str) -> DataFrame:
    """One row per pixel of every valid image."""
    set_aside(sat.image_rejects(_images(spark, root)).distinct(), fresh_dir(spark, "pixels"), "rejects")
    return _pixels(spark, root).select(*sat.PIXEL_COLUMNS)


def stack_channels(spark: SparkSession, root: str) -> DataFrame:
    """Per-channel images of each scan as one long table with a channel axis."""
    px = _pixels(spark, root).where(F.col("channel").isin(*specs.NON_HRV_CHANNELS))
    wide = px.groupBy("product_id", "y", "x").agg(
        *[F.max(F.when(F.col("channel") == c, F.col("value"))).alias(c) for c in specs.NON_HRV_CHANNELS]
    )
    return sat.stack_channels(wide, specs.NON_HRV_CHANNELS, ["product_id", "y", "x"])


def select_channels(spark: SparkSession, root: str) -> DataFrame:
    """The non-HRV band set in declared order; an absent channel gives null pixels."""
    dense = sat.dense_channels(sat.distinct_images(_images(spark, root)), specs.NON_HRV_CHANNELS)
    return dense.select("product_id", "channel", "channel_index", "y", "x", "value")


def select_roi(spark: SparkSession, root: str) -> DataFrame:
    """Pixels of every channel inside the validation region."""
    images = sat.distinct_images(_images(spark, root))
    return sat.explode_region(images, specs.ROI_X, specs.ROI_Y).select(*sat.PIXEL_COLUMNS)


def crop_bbox(spark: SparkSession, root: str) -> DataFrame:
    """Every image cropped to the pixel rectangle covering the UK box."""
    return sat.crop_bbox(sat.distinct_images(_images(spark, root)), "UK").select(*sat.PIXEL_COLUMNS)


def rescale_channels(spark: SparkSession, root: str) -> DataFrame:
    """Every pixel rescaled to [0, 1] with its channel's fixed bounds."""
    return sat.rescale_channels(_pixels(spark, root)).select("product_id", "channel", "y", "x", "value")


def quantize_half(spark: SparkSession, root: str) -> DataFrame:
    """Rescaled pixels rounded to half precision, as archived."""
    px = sat.quantize_half(sat.rescale_channels(_pixels(spark, root)))
    return px.select("product_id", "channel", "y", "x", "value")


def image_null_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing pixels in the validation region of every image."""
    fr = sat.image_null_fraction(sat.distinct_images(_images(spark, root)))
    return fr.select("product_id", "channel", "scan_time", "pixels", "missing", "null_fraction", "nulls_per_x")


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Images above five percent missing, per satellite and month."""
    fr = sat.image_null_fraction(sat.distinct_images(_images(spark, root)))
    return sat.quality_summary(fr)


def satellite_month_report(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue coverage and image quality per satellite and month, January to March 2024."""
    coverage = sat.scan_coverage(_products(spark, root), REPORT_MONTHS)
    # A scan time is the end rounded to five minutes, so images just outside the months may count.
    margin = F.make_dt_interval(F.lit(1))
    months = F.col("end_time").between(F.lit(REPORT_MONTHS[0]) - margin, F.lit(REPORT_MONTHS[-1]) + F.make_dt_interval(F.lit(32)))
    quality = sat.quality_summary(sat.image_null_fraction(sat.distinct_images(_images(spark, root).where(months))))
    return (
        coverage.join(quality, ["satellite", "month_start"], "left")
        .withColumn("images", F.coalesce("images", F.lit(0)).cast("long"))
        .withColumn("failing", F.coalesce("failing", F.lit(0)).cast("long"))
        .select("satellite", "month_start", "found", "expected", "missing", "images", "failing", "failing_share")
    )


def flatten_channel_attrs(spark: SparkSession, root: str) -> DataFrame:
    """One merged attribute map per product, keyed by channel, with the rounded end time."""
    return sat.flatten_channel_attrs(_images(spark, root), _products(spark, root))


def serialize_attrs(spark: SparkSession, root: str) -> DataFrame:
    """Image attributes and the decoder's typed metadata as storable text values, one map per image."""
    typed = sat.serialize_metadata(read_table(spark, root, "scan_metadata"))
    return sat.merge_attrs(sat.serialize_attrs(_images(spark, root)), typed)


def pixel_lonlat(spark: SparkSession, root: str) -> DataFrame:
    """Longitude and latitude of every distinct pixel centre."""
    return sat.pixel_lonlat(_images(spark, root)).select(
        "satellite", "x_geostationary", "y_geostationary", "longitude", "latitude"
    )


def resample_nearest(spark: SparkSession, root: str) -> DataFrame:
    """Each scan's HRV channel regridded onto its 3 km grid by nearest neighbour within 3 km."""
    images = sat.distinct_images(_images(spark, root))
    return sat.resample_nearest(images, "HRV", specs.NON_HRV_CHANNELS, 3000.0)


def _january_of_rss(spark: SparkSession, root: str, band_set: str) -> DataFrame:
    """Archive the month; products without one payload or with damaged images, and images that miss too many pixels, are reported beside it."""
    archive_root = fresh_dir(spark, "sat-archive")
    rows, result = plans.satellite_monthly_archive(
        _products(spark, root), _images(spark, root), archive_root, "rss", *JANUARY, band_set=band_set
    )
    set_aside(result.rejects, archive_root, "rejects")
    set_aside(result.report, archive_root, "quality")
    return rows.select(*plans.ARCHIVE_COLUMNS)


def satellite_monthly_archive(spark: SparkSession, root: str) -> DataFrame:
    """January 2024 of RSS non-HRV scans, rescaled and rounded to half precision."""
    return _january_of_rss(spark, root, "nonhrv")


def hrv_monthly_archive(spark: SparkSession, root: str) -> DataFrame:
    """January 2024 of the RSS high-resolution visible channel, rescaled and rounded."""
    return _january_of_rss(spark, root, "hrv")


def append_scans(spark: SparkSession, root: str) -> DataFrame:
    """Append January, then January and February again; the archive holds each scan once."""
    products, images = _products(spark, root), _images(spark, root)
    archive_root = fresh_dir(spark, "sat-archive")
    rss = products.where(F.col("satellite") == "rss")
    jan = rss.where((F.col("sensing_start") >= F.lit(JANUARY[0])) & (F.col("sensing_start") < F.lit(JANUARY[1])))
    jan_feb = rss.where((F.col("sensing_start") >= F.lit(JANUARY[0])) & (F.col("sensing_start") < F.lit(FEBRUARY[1])))
    plans.append_scans(jan, images, archive_root, "nonhrv", validate=False)
    plans.append_scans(jan_feb, images, archive_root, "nonhrv", validate=False)
    stored = plans.read_archive(spark, archive_root)
    return stored.select(
        F.to_timestamp(F.concat(F.col("month"), F.lit("-01 00:00:00"))).alias("month_start"),
        *plans.ARCHIVE_COLUMNS,
    )


def scan_block_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every scan of every satellite as pixel blocks; the months up to January 2024 are archived first, then all that is new."""
    products, images = _products(spark, root), _images(spark, root)
    archive_root = fresh_dir(spark, "scan-blocks")
    block_plans.append_blocks(products.where(F.col("sensing_start") < F.lit(JANUARY[1])), images, archive_root)
    block_plans.append_blocks(products, images, archive_root)
    return block_plans.read_blocks(spark, archive_root)
