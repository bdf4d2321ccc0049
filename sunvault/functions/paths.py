"""Archive file paths of time windows.

Monthly windows (over 27 and under 33 days) live at ``YYYY/MM/YYYYMM<suffix>``,
yearly windows (365 or 366 days) at ``YYYY/YYYY<suffix>`` and any other window at
``YYYY/MM/DD/<start>_<end><suffix>``.  The suffix is ``_{N}min.parquet`` for the
``passiv_{N}min_*`` reading archives and ``_{dataset}.pq`` otherwise.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_PV_DATASET = r"^passiv_(\d+)min_"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def partition_path(dataset: str | Column, start: str | Column, end: str | Column) -> Column:
    """Column expression for the archive path of window ``[start, end)`` of ``dataset``."""
    ds, s, e = _c(dataset), _c(start), _c(end)
    minutes = F.regexp_extract(ds, _PV_DATASET, 1)
    suffix = F.when(minutes != "", F.concat(F.lit("_"), minutes, F.lit("min.parquet"))).otherwise(
        F.concat(F.lit("_"), ds, F.lit(".pq"))
    )
    days = (F.unix_seconds(e) - F.unix_seconds(s)) / F.lit(86400.0)
    stamp = "yyyyMMdd'T'HHmmss"
    return (
        F.when(
            (days > 27) & (days < 33),
            F.concat(F.date_format(s, "yyyy/MM/yyyyMM"), suffix),
        )
        .when(days.isin(365.0, 366.0), F.concat(F.date_format(s, "yyyy/yyyy"), suffix))
        .otherwise(
            F.concat(
                F.date_format(s, "yyyy/MM/dd/"),
                F.date_format(s, stamp),
                F.lit("_"),
                F.date_format(e, stamp),
                suffix,
            )
        )
    )


def window_path(dataset: str, start: datetime, end: datetime) -> str:
    """The same path rule for one window known on the driver (a spec, not data)."""
    m = re.match(_PV_DATASET, dataset)
    suffix = f"_{m.group(1)}min.parquet" if m else f"_{dataset}.pq"
    days = (end - start).total_seconds() / 86400
    if 27 < days < 33:
        return f"{start:%Y/%m/%Y%m}{suffix}"
    if days in (365, 366):
        return f"{start:%Y/%Y}{suffix}"
    return f"{start:%Y/%m/%d}/{start:%Y%m%dT%H%M%S}_{end:%Y%m%dT%H%M%S}{suffix}"
