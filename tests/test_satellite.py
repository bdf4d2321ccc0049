"""Satellite operators checked against plain-Python versions of their rules."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from sunvault.operators import satellite as sat
from sunvault.sources.tables import read_table


def test_flatten_channel_attrs_matches_brute_force(spark, data_dir):
    images = read_table(spark, f"{data_dir}/odd", "sat_images")
    products = read_table(spark, f"{data_dir}/odd", "sat_products")
    got = {r["product_id"]: dict(r["attrs"]) for r in sat.flatten_channel_attrs(images, products).collect()}
    times = {r["product_id"]: r["scan_time"] for r in sat.with_scan_time(products).collect()}
    want: dict = {}
    for r in images.collect():
        entry = want.setdefault(r["product_id"], {})
        for k, v in r["attrs"].items():
            if k not in ("area", "_satpy_id"):
                entry[f"{r['channel']}_{k}"] = v
    for pid, entry in want.items():
        if pid in times:
            entry["end_time"] = times[pid].strftime("%Y-%m-%d %H:%M:%S")
    assert got == want


def test_ordinal_equals_a_global_row_number(spark, data_dir):
    products = sat.distinct_products(read_table(spark, f"{data_dir}/sf0.1", "sat_products"))
    mine = sat.ordinal(products, ["sensing_start", "product_id"], F.date_trunc("day", "sensing_start"))
    ref = products.withColumn("ref", F.row_number().over(Window.orderBy("sensing_start", "product_id")))
    joined = mine.join(ref.select("product_id", "ref"), "product_id")
    assert joined.where(F.col("position") != F.col("ref")).count() == 0
    assert joined.count() == products.count()


def test_explode_grid_rejects_truncated_images(spark, data_dir):
    images = read_table(spark, f"{data_dir}/odd", "sat_images")
    valid = sat.distinct_images(images).where(F.size("pixels") == F.col("ny") * F.col("nx"))
    expected = valid.select(F.sum(F.size("pixels"))).first()[0]
    assert sat.explode_grid(sat.distinct_images(images)).count() == expected
    rejects = sat.image_rejects(sat.distinct_images(images)).count()
    assert rejects == sat.distinct_images(images).count() - valid.count()


def test_rescale_stays_in_unit_interval_and_keeps_missing(spark, data_dir):
    px = sat.explode_grid(sat.distinct_images(read_table(spark, f"{data_dir}/sf0.1", "sat_images")))
    scaled = sat.rescale_channels(px)
    assert scaled.where((F.col("value") < 0) | (F.col("value") > 1)).count() == 0
    assert scaled.where(F.col("value").isNull()).count() == px.where(F.col("value").isNull()).count()
    rounded = sat.quantize_half(scaled)
    assert rounded.where((F.col("value") < 0) | (F.col("value") > 1)).count() == 0
    assert rounded.where(F.col("value").isNull()).count() == px.where(F.col("value").isNull()).count()


def test_explode_region_equals_explode_then_filter(spark):
    # Made-up image geometries: pixels land exactly on the box edges, steps of both signs, one zero step.
    schema = ("product_id bigint, satellite string, channel string, end_time timestamp, ny int, nx int, "
              "x_first double, y_first double, dx double, dy double, pixels array<float>")
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "rss", "IR_016", t, 6, 7, -1000.0, 0.0, 500.0, 250.0, [float(i) for i in range(42)]),
        (2, "rss", "IR_016", t, 6, 7, 2000.0, 1250.0, -500.0, -250.0, [float(i) for i in range(42)]),
        (3, "rss", "IR_016", t, 3, 3, 0.0, 0.0, 0.0, 100.0, [float(i) for i in range(9)]),
        (4, "rss", "IR_016", t, 3, 3, 9e6, 9e6, 1.0, 1.0, [float(i) for i in range(9)]),
    ]
    images = spark.createDataFrame(rows, schema)
    box_x, box_y = (1000.0, -500.0), (250.0, 1000.0)
    fast = sat.explode_region(images, box_x, box_y)
    slow = sat.explode_grid(images).where(
        F.col("x_geostationary").between(-500.0, 1000.0) & F.col("y_geostationary").between(250.0, 1000.0)
    )
    assert fast.count() > 0
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_crop_area_names(spark, data_dir):
    import pytest

    images = sat.distinct_images(read_table(spark, f"{data_dir}/odd", "sat_images"))
    assert sat.crop_bbox(images, "RSS").count() == sat.explode_grid(images).count()
    with pytest.raises(ValueError):
        sat.crop_bbox(images, "Atlantis")


def test_flatten_keeps_products_without_kept_attributes(spark):
    import datetime as dt

    schema = ("product_id bigint, satellite string, channel string, end_time timestamp, ny int, nx int, "
              "x_first double, y_first double, dx double, dy double, pixels array<float>, attrs map<string,string>")
    t = dt.datetime(2024, 1, 1)
    images = spark.createDataFrame(
        [(1, "rss", "IR_016", t, 1, 1, 0.0, 0.0, 1.0, 1.0, [1.0], {"area": "x", "_satpy_id": "y"}),
         (2, "rss", "IR_016", t, 1, 1, 0.0, 0.0, 1.0, 1.0, [1.0], {}),
         (3, "rss", "IR_039", t, 1, 1, 0.0, 0.0, 1.0, 1.0, [1.0], {"units": "K"})], schema)
    products = spark.createDataFrame(
        [(1, "rss", "c", t, dt.datetime(2024, 1, 1, 0, 2, 30), t, ["a.nat"])],
        "product_id bigint, satellite string, collection string, sensing_start timestamp, "
        "sensing_end timestamp, published_at timestamp, entries array<string>")
    got = {r["product_id"]: dict(r["attrs"]) for r in sat.flatten_channel_attrs(images, products).collect()}
    assert got == {1: {"end_time": "2024-01-01 00:00:00"}, 2: {}, 3: {"IR_039_units": "K"}}


def test_serialize_attrs_is_text_per_image(spark, data_dir):
    import json

    images = read_table(spark, f"{data_dir}/odd", "sat_images")
    out = sat.serialize_attrs(images)
    rows = out.collect()
    assert len(rows) == images.select("product_id", "channel").distinct().count()
    for r in rows:
        attrs = dict(r["attrs"])
        geometry = json.loads(attrs["geometry"])
        assert set(geometry) == {"ny", "nx", "x_first", "y_first", "dx", "dy"}
        assert "T" in attrs["end_time"]
        for v in attrs.values():
            assert v is None or v.lower() not in ("true", "false") or v in ("True", "False")


def test_resample_takes_the_nearest_pixel_and_the_smaller_of_two(spark):
    # Made-up grids: the target lies between source pixels, beyond the source's edge, and out of reach.
    import datetime as dt

    from sunvault.sources.tables import SCHEMAS

    t = dt.datetime(2024, 1, 1)
    fine = (1, "rss", "HRV", t, 2, 3, 0.0, 0.0, -1000.0, 1000.0, [0.0, 1.0, 2.0, 3.0, 4.0, float("nan")], {})
    coarse = (1, "rss", "IR_108", t, 1, 5, 500.0, 500.0, -1000.0, 3000.0, [0.0] * 5, {})
    images = spark.createDataFrame([fine, fine, coarse], SCHEMAS["sat_images"])
    plan = sat.resample_nearest(sat.distinct_images(images), "HRV", ("IR_108",), 1600.0)
    assert [r["value"] for r in plan.orderBy("x").collect()] == [0.0, 0.0, 1.0, 2.0, 2.0]
    far = sat.resample_nearest(sat.distinct_images(images), "HRV", ("IR_108",), 800.0)
    assert [r["value"] for r in far.orderBy("x").collect()] == [0.0, 0.0, 1.0, 2.0, None]
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    keys = [line.split("[")[1].split("]")[0] for line in text.splitlines() if "Aggregate [" in line]
    assert keys and not any("pixels" in k for k in keys)


def test_typed_metadata_becomes_text(spark):
    import datetime as dt

    from sunvault.sources.tables import SCHEMAS

    start, end = dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 3, 1, 12, 4, 9, 47039)
    rows = [
        (1, "HRV", "MSG-A", "seviri", None, start, end, True, {"projection_altitude": None}),
        (1, "IR_108", "MSG-A", "seviri", "native", start, start, False, None),
    ]
    metadata = spark.createDataFrame([*rows, rows[0]], SCHEMAS["scan_metadata"])
    got = {r["channel"]: r["attrs"] for r in sat.serialize_metadata(metadata).collect()}
    assert got == {
        "HRV": {
            "platform_name": "MSG-A", "sensor": "seviri", "start_time": "2024-03-01T12:00:00", "end_time": "2024-03-01T12:04:09.047039",
            "georef_offset_corrected": "True", "orbital_parameters": '{"projection_altitude":null}',
        },
        "IR_108": {
            "platform_name": "MSG-A", "sensor": "seviri", "reader": "native", "start_time": "2024-03-01T12:00:00",
            "end_time": "2024-03-01T12:00:00", "georef_offset_corrected": "False",
        },
    }
    texts = spark.createDataFrame([(1, "HRV", {"sensor": "?", "units": "%"}), (2, "HRV", {"units": "K"})], "product_id long, channel string, attrs map<string,string>")
    merged = {(r["product_id"], r["channel"]): r["attrs"] for r in sat.merge_attrs(texts, sat.serialize_metadata(metadata)).collect()}
    assert merged[1, "HRV"] == {**got["HRV"], "units": "%"} and merged[2, "HRV"] == {"units": "K"} and len(merged) == 3
