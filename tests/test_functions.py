"""Column expressions: time keys, paths, pixel rescaling and half-precision rounding."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunvault.functions import paths, pixels, timeops

UTC = dt.timezone.utc


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_round_to_five_minutes_ties_to_even(spark):
    got = one_col(
        spark,
        ["2024-01-01 00:02:30", "2024-01-01 00:07:30", "2024-01-01 00:12:40", "2024-01-31 23:57:30"],
        "s string",
        timeops.round_to_five_minutes(F.to_timestamp("s")),
    )
    assert got == [
        dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 10),
        dt.datetime(2024, 1, 1, 0, 15), dt.datetime(2024, 2, 1, 0, 0),
    ]


def test_parse_naive_utc_accepts_only_the_naive_forms(spark):
    values = [
        "2024-01-01 12:00:00", "2024-01-01T12:00:00", "2024-01-01 12:00:00+00:00", "2024-01-01T12:00:00Z",
        "2024-02-30 00:00:00", "2024-02-29 23:55:00", "2024-01-01 12:00:00.5", "2024-1-01 12:00:00", None, "",
    ]
    got = one_col(spark, values, "s string", timeops.parse_naive_utc("s"))
    assert got == [
        dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 12), None, None,
        None, dt.datetime(2024, 2, 29, 23, 55), None, None, None, None,
    ]


def test_windows_start_on_their_boundaries(spark):
    df = spark.createDataFrame([("2024-01-01 12:00:00",), ("2024-01-01 11:59:59",), ("2024-01-07 00:00:00",),
                                ("2024-01-02 11:00:00",)], "s string").select(F.to_timestamp("s").alias("t"))
    rows = df.select(timeops.month_start("t"), timeops.week_start_sunday("t"), timeops.year_start("t")).collect()
    assert rows[0][0] == dt.datetime(2024, 1, 1, 12)
    assert rows[1][0] == dt.datetime(2023, 12, 1, 12)
    assert rows[2][1] == dt.datetime(2024, 1, 7)
    assert rows[1][1] == dt.datetime(2023, 12, 31)
    assert rows[3][2] == dt.datetime(2023, 1, 2, 12)
    assert rows[0][2] == dt.datetime(2023, 1, 2, 12)


def test_scan_time_from_name(spark):
    got = one_col(
        spark,
        ["MSGX-SEVI-MSG15-0100-NA-20230910221240.874000000Z-NA.nat", "manifest.xml", "x-20231340221240.nat", "1234"],
        "s string",
        timeops.scan_time_from_name("s"),
    )
    assert got == [dt.datetime(2023, 9, 10, 22, 12, 40), None, None, None]


def test_ceil_to_period(spark):
    got = one_col(spark, ["2024-01-01 00:01:00", "2024-01-01 00:05:00"], "s string",
                  timeops.ceil_to_period(F.to_timestamp("s"), F.lit(5)))
    assert got == [dt.datetime(2024, 1, 1, 0, 5), dt.datetime(2024, 1, 1, 0, 5)]


@pytest.mark.parametrize(
    "dataset,start,end,expected",
    [
        ("passiv_5min_monthly", dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 2, 1, 12), "2024/01/202401_5min.parquet"),
        ("passiv_30min_yearly", dt.datetime(2023, 1, 2, 12), dt.datetime(2024, 1, 2, 12), "2023/2023_30min.parquet"),
        ("passiv_30min_yearly", dt.datetime(2024, 1, 2, 12), dt.datetime(2025, 1, 2, 12), "2024/2024_30min.parquet"),
        ("pv_weekly", dt.datetime(2023, 12, 31), dt.datetime(2024, 1, 7),
         "2023/12/31/20231231T000000_20240107T000000_pv_weekly.pq"),
    ],
)
def test_partition_path_rule(spark, dataset, start, end, expected):
    assert paths.window_path(dataset, start, end) == expected
    df = spark.createDataFrame([(dataset, start, end)], "d string, s timestamp, e timestamp")
    assert df.select(paths.partition_path("d", "s", "e")).first()[0] == expected


def test_rescale_keeps_missing_and_clips(spark):
    df = spark.createDataFrame([(100.0,), (400.0,), (float("nan"),), (None,), (256.0,)], "v double")
    got = [r[0] for r in df.select(pixels.rescale(F.lit("IR_108"), "v")).collect()]
    assert got[:4] == [0.0, 1.0, None, None]
    assert got[4] == pytest.approx((256.0 - 199.10002) / (313.2767 - 199.10002), rel=1e-6)


def test_quantize_half_equals_numpy_float16(spark):
    rng = np.random.default_rng(7)
    exact = [0.0, 1.0, 0.1, 0.5, 2.0 ** -14, 2.0 ** -24, 2.0 ** -25, 3 * 2.0 ** -25, 0.25 + 2.0 ** -13,
             0.25 + 3 * 2.0 ** -13, 1 - 2.0 ** -12, 65504.0, -0.3]
    ties = [(k + 0.5) * 2.0 ** -11 for k in range(0, 2048, 7)]
    values = np.concatenate([rng.random(20000), np.array(exact + ties)]).astype(np.float32)
    df = spark.createDataFrame([(float(v),) for v in values], "v float")
    got = np.array([r[0] for r in df.select(pixels.quantize_half("v")).collect()], dtype=np.float32)
    want = values.astype(np.float16).astype(np.float32)
    assert np.array_equal(got, want)
    again = np.array(
        [r[0] for r in spark.createDataFrame([(float(v),) for v in got], "v float").select(pixels.quantize_half("v")).collect()],
        dtype=np.float32,
    )
    assert np.array_equal(again, got)


def test_quantize_half_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "v float")
    assert df.select(pixels.quantize_half("v")).first()[0] is None
