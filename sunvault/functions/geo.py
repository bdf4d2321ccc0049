"""Geodesy as column expressions: geostationary pixel positions and British National Grid.

The series are split across several ``select`` steps by the callers (each helper
returns a dict of named columns) so that generated code stays small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunvault import specs


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_geos_lonlat(df: DataFrame, x: str, y: str, sub_lon: Column,
                     lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Add longitude and latitude (degrees) of geostationary pixel centres; null off the disk.

    ``x`` and ``y`` are projection metres (x east, y north) and ``sub_lon`` the
    sub-satellite longitude in degrees (CGMS normalized geostationary projection).
    Intermediate terms are separate columns, each computed once per row.
    """
    a, b, h = specs.GEOS_A, specs.GEOS_B, specs.GEOS_H
    big_h = a + h
    ratio = (a * a) / (b * b)
    out = df.withColumns({"_sx": F.col(x) / F.lit(h), "_sy": F.col(y) / F.lit(h), "_sub": sub_lon})
    out = out.withColumns({
        "_cxcy": F.cos("_sx") * F.cos("_sy"),
        "_sxcy": F.sin("_sx") * F.cos("_sy"),
        "_c": F.cos("_sy") * F.cos("_sy") + F.lit(ratio) * F.sin("_sy") * F.sin("_sy"),
    })
    hc = F.lit(big_h) * F.col("_cxcy")
    out = out.withColumn("_d", hc * hc - F.col("_c") * F.lit(big_h * big_h - a * a))
    out = out.withColumn("_sn", (hc - F.sqrt(F.when(F.col("_d") >= 0, F.col("_d")))) / F.col("_c"))
    out = out.withColumns({
        "_s1": F.lit(big_h) - F.col("_sn") * F.col("_cxcy"),
        "_s2": F.col("_sn") * F.col("_sxcy"),
        "_s3": F.col("_sn") * F.sin("_sy"),
    })
    on_disk = F.col("_d") >= 0
    out = out.withColumns({
        lon: F.when(on_disk, F.col("_sub") + F.degrees(F.atan(F.col("_s2") / F.col("_s1")))),
        lat: F.when(on_disk, F.degrees(F.atan(
            F.lit(ratio) * F.col("_s3") / F.sqrt(F.col("_s1") * F.col("_s1") + F.col("_s2") * F.col("_s2"))
        ))),
    })
    return out.drop("_sx", "_sy", "_sub", "_cxcy", "_sxcy", "_c", "_d", "_sn", "_s1", "_s2", "_s3")


def sub_longitude(satellite: str | Column) -> Column:
    """Sub-satellite longitude of a named satellite."""
    sat = _c(satellite)
    expr = None
    for name, s in specs.SATELLITES.items():
        expr = (F.when(sat == name, F.lit(s.sub_longitude)) if expr is None
                else expr.when(sat == name, F.lit(s.sub_longitude)))
    return expr


def wgs84_to_osgb(df: DataFrame, lat: str, lon: str, easting: str = "easting",
                  northing: str = "northing") -> DataFrame:
    """Add British National Grid ``easting`` and ``northing`` (float metres) for WGS84 points.

    Steps: geodetic to cartesian on WGS84 (height 0), Helmert shift to OSGB36,
    cartesian back to geodetic on Airy 1830 (Bowring's formula), then the
    National Grid transverse Mercator series.
    """
    a, b = specs.WGS84_A, specs.WGS84_B
    e2 = (a * a - b * b) / (a * a)
    phi, lam = F.radians(_c(lat)), F.radians(_c(lon))
    nu = F.lit(a) / F.sqrt(1 - F.lit(e2) * F.sin(phi) * F.sin(phi))
    out = df.withColumns({
        "_x": nu * F.cos(phi) * F.cos(lam),
        "_y": nu * F.cos(phi) * F.sin(lam),
        "_z": F.lit(1 - e2) * nu * F.sin(phi),
    })
    tx, ty, tz = specs.HELMERT_T
    s = specs.HELMERT_S_PPM * 1e-6
    rx, ry, rz = (r / 3600.0 * math.pi / 180.0 for r in specs.HELMERT_R_ARCSEC)
    x, y, z = F.col("_x"), F.col("_y"), F.col("_z")
    out = out.withColumns({
        "_x2": F.lit(tx) + x * (1 + s) - y * rz + z * ry,
        "_y2": F.lit(ty) + x * rz + y * (1 + s) - z * rx,
        "_z2": F.lit(tz) - x * ry + y * rx + z * (1 + s),
    })
    a2, b2 = specs.AIRY_A, specs.AIRY_B
    e2a = (a2 * a2 - b2 * b2) / (a2 * a2)
    ep2 = (a2 * a2 - b2 * b2) / (b2 * b2)
    p = F.sqrt(F.col("_x2") * F.col("_x2") + F.col("_y2") * F.col("_y2"))
    out = out.withColumns({"_p": p, "_lam": F.atan2(F.col("_y2"), F.col("_x2"))})
    # Bowring's closed form for the latitude: exact to well under a millimetre
    # near the surface, and, unlike a fixed-point iteration, a shallow
    # expression that stays small when the optimizer inlines it.
    out = out.withColumn("_th", F.atan2(F.col("_z2") * a2, F.col("_p") * b2))
    out = out.withColumn(
        "_phi",
        F.atan2(
            F.col("_z2") + F.lit(ep2 * b2) * F.pow(F.sin("_th"), 3),
            F.col("_p") - F.lit(e2a * a2) * F.pow(F.cos("_th"), 3),
        ),
    )
    out = national_grid(out, "_phi", "_lam", easting, northing)
    return out.drop("_x", "_y", "_z", "_x2", "_y2", "_z2", "_p", "_lam", "_th", "_phi")


def national_grid(df: DataFrame, phi_col: str, lam_col: str, easting: str, northing: str) -> DataFrame:
    """Transverse Mercator on Airy 1830 with National Grid constants; angles in radians."""
    a, b, f0 = specs.AIRY_A, specs.AIRY_B, specs.NG_F0
    phi0, lam0 = math.radians(specs.NG_LAT0), math.radians(specs.NG_LON0)
    e2 = (a * a - b * b) / (a * a)
    n = (a - b) / (a + b)
    phi, lam = F.col(phi_col), F.col(lam_col)
    sin_p, cos_p, tan_p = F.sin(phi), F.cos(phi), F.tan(phi)
    out = df.withColumns({
        "_nu": F.lit(a * f0) / F.sqrt(1 - F.lit(e2) * sin_p * sin_p),
        "_rho": F.lit(a * f0 * (1 - e2)) / F.pow(1 - F.lit(e2) * sin_p * sin_p, 1.5),
        "_dphi": phi - F.lit(phi0),
        "_sphi": phi + F.lit(phi0),
        "_dl": lam - F.lit(lam0),
    })
    nu, rho = F.col("_nu"), F.col("_rho")
    dphi, sphi, dl = F.col("_dphi"), F.col("_sphi"), F.col("_dl")
    eta2 = nu / rho - 1
    m = F.lit(b * f0) * (
        F.lit(1 + n + 1.25 * n * n + 1.25 * n ** 3) * dphi
        - F.lit(3 * n + 3 * n * n + 21.0 / 8 * n ** 3) * F.sin(dphi) * F.cos(sphi)
        + F.lit(15.0 / 8 * n * n + 15.0 / 8 * n ** 3) * F.sin(2 * dphi) * F.cos(2 * sphi)
        - F.lit(35.0 / 24 * n ** 3) * F.sin(3 * dphi) * F.cos(3 * sphi)
    )
    out = out.withColumns({"_m": m, "_eta2": eta2})
    m, eta2 = F.col("_m"), F.col("_eta2")
    t2 = tan_p * tan_p
    i = m + F.lit(specs.NG_N0)
    ii = nu / 2 * sin_p * cos_p
    iii = nu / 24 * sin_p * F.pow(cos_p, 3) * (5 - t2 + 9 * eta2)
    iiia = nu / 720 * sin_p * F.pow(cos_p, 5) * (61 - 58 * t2 + t2 * t2)
    iv = nu * cos_p
    v = nu / 6 * F.pow(cos_p, 3) * (nu / rho - t2)
    vi = nu / 120 * F.pow(cos_p, 5) * (5 - 18 * t2 + t2 * t2 + 14 * eta2 - 58 * t2 * eta2)
    north = i + ii * F.pow(dl, 2) + iii * F.pow(dl, 4) + iiia * F.pow(dl, 6)
    east = F.lit(specs.NG_E0) + iv * dl + v * F.pow(dl, 3) + vi * F.pow(dl, 5)
    out = out.withColumns({easting: east.cast("float"), northing: north.cast("float")})
    return out.drop("_nu", "_rho", "_dphi", "_sphi", "_dl", "_m", "_eta2")
