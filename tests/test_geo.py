"""Geodesy: National Grid projection, Helmert shift and geostationary pixel positions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sunvault import specs
from sunvault.functions import geo


def dms(d, m, s):
    return d + m / 60 + s / 3600


def test_national_grid_projection_check_point(spark):
    # Worked example of the Ordnance Survey guide (OSGB36 geodetic input).
    lat, lon = dms(52, 39, 27.2531), dms(1, 43, 4.5177)
    df = spark.createDataFrame([(math.radians(lat), math.radians(lon))], "phi double, lam double")
    row = geo.national_grid(df, "phi", "lam", "e", "n").first()
    assert row["e"] == pytest.approx(651409.903, abs=0.07)
    assert row["n"] == pytest.approx(313177.270, abs=0.07)


def brute_force_osgb(lat, lon):
    """Plain-Python twin of the WGS84 to National Grid chain."""
    a, b = specs.WGS84_A, specs.WGS84_B
    e2 = (a * a - b * b) / (a * a)
    phi, lam = math.radians(lat), math.radians(lon)
    nu = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    x, y, z = nu * math.cos(phi) * math.cos(lam), nu * math.cos(phi) * math.sin(lam), (1 - e2) * nu * math.sin(phi)
    tx, ty, tz = specs.HELMERT_T
    s = specs.HELMERT_S_PPM * 1e-6
    rx, ry, rz = (math.radians(r / 3600) for r in specs.HELMERT_R_ARCSEC)
    x2 = tx + (1 + s) * x - rz * y + ry * z
    y2 = ty + rz * x + (1 + s) * y - rx * z
    z2 = tz - ry * x + rx * y + (1 + s) * z
    a2, b2 = specs.AIRY_A, specs.AIRY_B
    e2a = (a2 * a2 - b2 * b2) / (a2 * a2)
    p = math.hypot(x2, y2)
    phi2 = math.atan2(z2, p * (1 - e2a))
    while True:
        nu2 = a2 / math.sqrt(1 - e2a * math.sin(phi2) ** 2)
        nxt = math.atan2(z2 + e2a * nu2 * math.sin(phi2), p)
        if abs(nxt - phi2) < 1e-13:
            phi2 = nxt
            break
        phi2 = nxt
    lam2 = math.atan2(y2, x2)
    f0, n = specs.NG_F0, (a2 - b2) / (a2 + b2)
    phi0, lam0 = math.radians(specs.NG_LAT0), math.radians(specs.NG_LON0)
    nu = a2 * f0 / math.sqrt(1 - e2a * math.sin(phi2) ** 2)
    rho = a2 * f0 * (1 - e2a) * (1 - e2a * math.sin(phi2) ** 2) ** -1.5
    eta2 = nu / rho - 1
    dp, sp = phi2 - phi0, phi2 + phi0
    m = b2 * f0 * ((1 + n + 1.25 * n ** 2 + 1.25 * n ** 3) * dp
                   - (3 * n + 3 * n ** 2 + 21 / 8 * n ** 3) * math.sin(dp) * math.cos(sp)
                   + (15 / 8 * n ** 2 + 15 / 8 * n ** 3) * math.sin(2 * dp) * math.cos(2 * sp)
                   - 35 / 24 * n ** 3 * math.sin(3 * dp) * math.cos(3 * sp))
    c, sn, t = math.cos(phi2), math.sin(phi2), math.tan(phi2)
    dl = lam2 - lam0
    north = (m + specs.NG_N0 + nu / 2 * sn * c * dl ** 2
             + nu / 24 * sn * c ** 3 * (5 - t ** 2 + 9 * eta2) * dl ** 4
             + nu / 720 * sn * c ** 5 * (61 - 58 * t ** 2 + t ** 4) * dl ** 6)
    east = (specs.NG_E0 + nu * c * dl + nu / 6 * c ** 3 * (nu / rho - t ** 2) * dl ** 3
            + nu / 120 * c ** 5 * (5 - 18 * t ** 2 + t ** 4 + 14 * eta2 - 58 * t ** 2 * eta2) * dl ** 5)
    return east, north


def test_wgs84_to_osgb_matches_brute_force(spark):
    points = [(52.59, -1.79), (50.21, -2.55), (58.58, 0.83), (55.94, -5.25), (51.5007, -0.1246)]
    df = spark.createDataFrame(points, "lat double, lon double")
    rows = geo.wgs84_to_osgb(df, "lat", "lon").collect()
    for r in rows:
        e, n = brute_force_osgb(r["lat"], r["lon"])
        assert r["easting"] == pytest.approx(e, abs=0.1)
        assert r["northing"] == pytest.approx(n, abs=0.1)
    # Big Ben sits near E 530269, N 179640 on the National Grid.
    big_ben = [r for r in rows if r["lat"] == 51.5007][0]
    assert big_ben["easting"] == pytest.approx(530269, abs=10)
    assert big_ben["northing"] == pytest.approx(179640, abs=10)


def test_geostationary_lonlat_check_and_off_disk(spark):
    df = spark.createDataFrame([("rss", -480064.6, 4512606.3), ("rss", 0.0, 0.0), ("iodc", 0.0, 0.0),
                                ("rss", 6_000_000.0, 0.0)], "satellite string, x double, y double")
    rows = geo.with_geos_lonlat(df, "x", "y", geo.sub_longitude("satellite")).collect()
    assert rows[0]["longitude"] == pytest.approx(2.4443, abs=1e-3)
    assert rows[0]["latitude"] == pytest.approx(49.4489, abs=1e-3)
    assert rows[1]["longitude"] == pytest.approx(9.5) and rows[1]["latitude"] == pytest.approx(0.0)
    assert rows[2]["longitude"] == pytest.approx(45.5)
    assert rows[3]["longitude"] is None and rows[3]["latitude"] is None


def test_project_osgb_job_covers_every_distinct_position(spark, data_dir):
    from sunvault.jobs import pv

    out = pv.project_osgb(spark, f"{data_dir}/odd")
    systems = spark.read.parquet(f"{data_dir}/odd/pv_systems.parquet")
    assert out.count() == systems.select("ss_id", "latitude_rounded", "longitude_rounded").distinct().count()
    assert out.where(F.col("latitude_rounded").isNotNull() & F.col("easting").isNull()).count() == 0
