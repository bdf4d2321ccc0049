"""Pixel value expressions: missing values, rescaling and half-precision rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunvault import specs


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(v: str | Column) -> Column:
    """NaN becomes NULL, so that every aggregate and clip treats it as missing."""
    c = _c(v).cast("double")
    return F.when(~F.isnan(c), c)


def channel_bound(channel: str | Column, which: int) -> Column:
    """Lower (``which=0``) or upper (``which=1``) rescaling bound of a channel; null if unknown."""
    ch = _c(channel)
    expr = None
    for name, bounds in specs.CHANNEL_BOUNDS.items():
        expr = (F.when(ch == name, F.lit(bounds[which])) if expr is None
                else expr.when(ch == name, F.lit(bounds[which])))
    return expr


def rescale(channel: str | Column, v: str | Column) -> Column:
    """``(v - min) / (max - min)`` with the channel's bounds, clipped to [0, 1], as float.

    Computed in double.  A null, or a channel without bounds, gives null; it is never clipped (``least`` and
    ``greatest`` would turn it into a bound).
    """
    return rescale_between(v, channel_bound(channel, 0), channel_bound(channel, 1))


def rescale_between(v: str | Column, lo: Column, hi: Column) -> Column:
    """:func:`rescale` with given bounds."""
    scaled = (nan_to_null(v) - lo) / (hi - lo)
    return F.when(scaled.isNotNull(), F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))).cast("float")


def quantize_half(v: str | Column) -> Column:
    """Round to the nearest IEEE 754 binary16 value (ties to even), returned as float.

    The spacing of half-precision values around ``|v|`` is
    ``2^(max(e, -14) - 10)`` with ``e = floor(log2 |v|)``; dividing by a power of
    two is exact, so ``rint`` (ties to even) on the quotient rounds exactly.
    ``e`` is corrected by one where the floating-point logarithm lands on the
    wrong side of a power of two.  Magnitudes that round past 65504 overflow to
    infinity, as binary16 does.
    """
    x = _c(v).cast("double")
    a = F.abs(x)
    e0 = F.floor(F.log2(a))
    e1 = F.when(F.pow(F.lit(2.0), e0 + 1) <= a, e0 + 1).when(F.pow(F.lit(2.0), e0) > a, e0 - 1).otherwise(e0)
    q = F.pow(F.lit(2.0), F.greatest(e1, F.lit(-14.0)) - 10)
    rounded = F.rint(x / q) * q
    out = (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(x) | (a == 0), x)
        .when(a >= 65520.0, F.signum(x) * F.lit(float("inf")))
        .otherwise(rounded)
    )
    return out.cast("float")
