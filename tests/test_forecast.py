"""Forecast merging: the conflict rule, names, tiles round trip and the two-map merge."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from sunvault.operators import forecast as fc
from sunvault.sources.tables import read_table

CELL = ("model string, init_time timestamp, step_hours int, member int, level_type string, level int, "
        "variable string, step_type string, cell bigint, value double")
T0 = dt.datetime(2024, 1, 1)


def cell(variable, cell_id, value, level_type="heightAboveGround", level=2, step=0, member=None):
    return ("gfs", T0, step, member, level_type, level, variable, "instant", cell_id, value)


def test_merge_rule_collapses_equal_and_missing_and_sets_aside_conflicts(spark):
    rows = [cell("t2m", 1, 1.0), cell("t2m", 1, 1.0), cell("t2m", 2, 1.0), cell("t2m", 2, None),
            cell("t2m", 3, 1.0), cell("t2m", 3, 2.0), cell("d2m", 3, 5.0), cell("t2m", 4, float("nan")),
            cell("d2m", 4, 7.0)]
    df = spark.createDataFrame(rows, CELL)
    merged, conflicts = fc.merge_variables(df, ["t2m", "d2m"], ["step_hours", "cell"])
    got = {r["cell"]: (r["t2m"], r["d2m"]) for r in merged.collect()}
    assert got == {1: (1.0, None), 2: (1.0, None), 4: (None, 7.0)}
    c = conflicts.collect()
    assert [(r["cell"], r["variable"], r["low"], r["high"]) for r in c] == [(3, "t2m", 1.0, 2.0)]


def test_qualified_names(spark):
    df = spark.createDataFrame(
        [("t", "surface", "instant"), ("t2m", "heightAboveGround", "instant"), ("t", "isobaricInhPa", "instant")],
        "variable string, level_type string, step_type string",
    )
    assert [r[0] for r in df.select(fc.qualified_name()).collect()] == ["t_surface_instant", "t2m_instant", "t"]


def test_pack_tiles_round_trip(spark, data_dir):
    cells = read_table(spark, f"{data_dir}/odd", "nwp_cells").where(F.col("model") == "icon_global")
    tiles, bad = fc.pack_tiles(cells, 100)
    assert tiles.where(F.size("values") != 100).count() == 0
    unpacked = fc.unpack_tiles(tiles, 100)
    field = ["model", "init_time", "step_hours", "member", "level_type", "level", "variable", "step_type"]
    merged = fc.merge_values(cells, [*field, "cell"])
    keyed = merged.withColumn("block", F.floor(F.col("cell") / 100))
    same = [keyed[c].eqNullSafe(bad[c]) for c in [*field, "block"]]
    good = keyed.join(bad, same, "left_anti")
    want = good.where(F.col("value").isNotNull()).select(*field, "cell", "value")
    assert unpacked.exceptAll(want).count() == 0 and want.exceptAll(unpacked).count() == 0


def test_merge_surface_and_levels_matches_brute_force(spark, data_dir):
    cells = read_table(spark, f"{data_dir}/sf0.01", "nwp_cells").where(
        (F.col("model") == "icon_global") & (F.col("init_time") == F.lit(T0))
    )
    rows, _ = fc.merge_surface_and_levels(cells, ["step_hours", "cell"])
    got = {(r["step_hours"], r["cell"]): (dict(r["surface_values"]), dict(r["level_values"])) for r in rows.collect()}
    values = defaultdict(set)
    keys = set()
    for r in cells.collect():
        if r["level_type"] not in ("surface", "isobaricInhPa"):
            continue
        key = (r["step_hours"], r["cell"])
        keys.add(key)
        side = "s" if r["level_type"] == "surface" else "l"
        name = r["variable"] if side == "s" else f"{r['variable']}_{r['level']}"
        v = r["value"]
        values[(key, side, name)] |= set() if v is None or math.isnan(v) else {v}
    want = {k: ({}, {}) for k in keys}
    for (key, side, name), vs in values.items():
        if len(vs) == 1:
            want[key][0 if side == "s" else 1][name] = next(iter(vs))
    assert got == want


def test_ensemble_stats_population_spread(spark):
    rows = [("ecmwf_ens", T0, 0, m, "surface", 0, "tcc", "instant", 7, float(m)) for m in (1, 2, 3, 4)]
    rows += [("ecmwf_ens", T0, 0, 1, "surface", 0, "tcc", "instant", 8, 1.0),
             ("ecmwf_ens", T0, 0, 1, "surface", 0, "tcc", "instant", 8, 2.0),
             ("ecmwf_ens", T0, 0, 2, "surface", 0, "tcc", "instant", 9, None)]
    out = {r["cell"]: r for r in fc.ensemble_stats(spark.createDataFrame(rows, CELL)).collect()}
    assert out[7]["members"] == 4 and out[7]["mean"] == 2.5
    assert math.isclose(out[7]["std"], math.sqrt(1.25))
    assert 8 not in out
    assert out[9]["members"] == 0 and out[9]["mean"] is None


def test_merge_ignores_input_order(spark, data_dir):
    cells = read_table(spark, f"{data_dir}/odd", "nwp_cells").where(F.col("model") == "gfs")
    variables = ["t2m", "d2m", "r2", "u10", "v10"]
    a, _ = fc.merge_variables(cells, variables, ["init_time", "step_hours", "cell"])
    shuffled = cells.orderBy(F.rand(11)).repartition(7)
    b, _ = fc.merge_variables(shuffled, variables, ["init_time", "step_hours", "cell"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_normalize_fields_shared_schema(spark, data_dir):
    cells = read_table(spark, f"{data_dir}/odd", "nwp_cells")
    out = fc.normalize_fields(cells)
    assert out.columns == ["model", "init_time", "step_hours", "valid_time", "member", "variable",
                           "pressure_hpa", "cell", "value"]
    kept = fc.filter_level_types(cells)
    assert out.count() == kept.count()
    assert out.where(F.col("valid_time") != F.col("init_time") + F.make_dt_interval(F.lit(0), F.col("step_hours"))).count() == 0
    assert out.where(F.isnan("value")).count() == 0
    assert out.where(F.col("variable") == "unknown_surface_instant").count() == 0
    assert out.where(F.col("pressure_hpa").isNotNull() & F.col("variable").contains("_surface_")).count() == 0
