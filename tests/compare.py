"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "pv_systems", "pv_readings", "api_responses", "sat_products", "sat_images",
    "nwp_cells", "grid_cells", "landed_files", "decoded_fields", "provider_files",
    "backfill_orders", "landing_index", "scan_metadata",
]


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None or v is np.ma.masked:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, list | tuple | np.ndarray):
        items = v.tolist() if np.ma.isMaskedArray(v) else list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and not isinstance(v, np.ndarray):
            return tuple(sorted((k, _norm(x, digits)) for k, x in items))
        return tuple(_norm(x, digits) for x in items)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def rows(pdf: pd.DataFrame, columns: list[str], digits: int = 6) -> Counter:
    out = Counter()
    for rec in pdf[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _coarse(v):
    if isinstance(v, float):
        return ("f", round(v, 2))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", repr(v))


def _tolerant_diff(only_a: Counter, only_b: Counter) -> tuple[Counter, Counter]:
    """Pair up rows that differ only by float rounding (summation order)."""
    left = sorted(only_a.elements(), key=lambda r: tuple(_coarse(v) for v in r))
    right = sorted(only_b.elements(), key=lambda r: tuple(_coarse(v) for v in r))
    if len(left) != len(right):
        return only_a, only_b
    if all(_close(p, q) for p, q in zip(left, right)):
        return Counter(), Counter()
    return only_a, only_b


def assert_same(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, digits: int = 6) -> None:
    assert list(spark_pdf.columns) == list(ref_pdf.columns), (list(spark_pdf.columns), list(ref_pdf.columns))
    a, b = rows(spark_pdf, list(spark_pdf.columns), 12), rows(ref_pdf, list(ref_pdf.columns), 12)
    only_spark, only_ref = _tolerant_diff(a - b, b - a)
    assert not only_spark and not only_ref, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_ref.values())} only in reference, e.g. {list(only_ref)[:3]}"
    )
