"""Forecast field operators on the long cell table.

A forecast value is keyed by run (``model``, ``init_time``), ``step_hours``,
field (``level_type``, ``level``, ``variable``, ``step_type``), optional ensemble
``member`` and ``cell``.  Decoders may deliver a key more than once; values are
merged by one rule everywhere (:func:`merge_values`): NaN counts as missing,
equal values and missing values collapse, and two different non-missing values
are a conflict that is set aside rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunvault import specs
from sunvault.functions.pixels import nan_to_null

RUN = ["model", "init_time"]
FIELD = ["level_type", "level", "variable", "step_type"]


def filter_level_types(cells: DataFrame) -> DataFrame:
    """Rows on surface, above-ground and pressure levels, without the decoder's ``unknown`` field."""
    lt, var, st = specs.UNKNOWN_FIELD
    unknown = (F.col("level_type") == lt) & (F.col("variable") == var) & (F.col("step_type") == st)
    return cells.where(F.col("level_type").isin(*specs.KEPT_LEVEL_TYPES) & ~unknown)


def qualified_name(level_type: str | Column = "level_type", variable: str | Column = "variable",
                   step_type: str | Column = "step_type") -> Column:
    """Field name that cannot clash across level types.

    Surface fields become ``{variable}_surface_{step_type}``, above-ground fields
    ``{variable}_{step_type}``; pressure-level names stay unchanged.
    """
    lt = F.col(level_type) if isinstance(level_type, str) else level_type
    v = F.col(variable) if isinstance(variable, str) else variable
    st = F.col(step_type) if isinstance(step_type, str) else step_type
    return (
        F.when(lt == "surface", F.concat_ws("_", v, F.lit("surface"), st))
        .when(lt == "heightAboveGround", F.concat_ws("_", v, st))
        .otherwise(v)
    )


def qualify_variables(cells: DataFrame) -> DataFrame:
    """Distinct fields per model with their unambiguous names."""
    fields = cells.where(F.col("level_type").isin(*specs.KEPT_LEVEL_TYPES)).select(
        "model", *FIELD
    ).distinct()
    return fields.withColumn("name", qualified_name())


def merge_values(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """One row per key: the merged value and whether the key is a conflict.

    ``min`` and ``max`` of the non-missing values are partial aggregates, so a
    hot key is combined map-side before the shuffle.  ``value`` is null for a
    conflict; ``low`` and ``high`` keep the disagreeing values for the report.
    """
    v = nan_to_null(value)
    merged = df.groupBy(*keys).agg(F.min(v).alias("low"), F.max(v).alias("high"))
    conflict = F.col("low") < F.col("high")
    return merged.select(
        *keys,
        F.when(~F.coalesce(conflict, F.lit(False)), F.col("low")).alias(value),
        F.coalesce(conflict, F.lit(False)).alias("conflict"),
        "low",
        "high",
    )


def assembled_fields(cells: DataFrame) -> DataFrame:
    """Kept level types, named fields and ``pressure_hpa`` (null off pressure levels)."""
    kept = filter_level_types(cells)
    return kept.select(
        *RUN,
        "step_hours",
        "member",
        qualified_name().alias("variable"),
        F.when(F.col("level_type") == "isobaricInhPa", F.col("level")).cast("int").alias("pressure_hpa"),
        "cell",
        "value",
    )


def step_level_index(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dense 0-based ranks of each run's steps (all level types) and pressure levels.

    Both tables hold one row per run and distinct axis value, so they are small
    and ranked per run without one global task.
    """
    steps = cells.select(*RUN, "step_hours").distinct().withColumn(
        "step_index", (F.dense_rank().over(Window.partitionBy(*RUN).orderBy("step_hours")) - 1).cast("int")
    )
    levels = (
        cells.where(F.col("level_type") == "isobaricInhPa")
        .select(*RUN, F.col("level").alias("pressure_hpa"))
        .distinct()
        .withColumn(
            "level_index",
            (F.dense_rank().over(Window.partitionBy(*RUN).orderBy("pressure_hpa")) - 1).cast("int"),
        )
    )
    return steps, levels


def assemble_runs(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merged, uniquely named rows of every run with step and level positions.

    Returns ``(rows, conflicts)``; conflicting keys are left out of ``rows``.  The positions are
    broadcast: a run has at most some hundred steps and levels, whatever its number of cells.
    """
    named = assembled_fields(cells)
    keys = [*RUN, "step_hours", "variable", "pressure_hpa", "cell"]
    merged = merge_values(named, keys)
    steps, levels = step_level_index(cells)
    rows = (
        merged.where(~F.col("conflict"))
        .join(F.broadcast(steps), [*RUN, "step_hours"], "left")
        .join(F.broadcast(levels), [*RUN, "pressure_hpa"], "left")
        .select(*RUN, "step_hours", "step_index", "variable", "pressure_hpa", "level_index", "cell", "value")
    )
    conflicts = merged.where("conflict").select(*keys, "low", "high")
    return rows, conflicts


def order_runs(rows: DataFrame) -> DataFrame:
    """Rows in run, step, then pressure order (range-partitioned sort, no single task)."""
    return rows.orderBy(*RUN, "step_index", F.col("level_index").asc_nulls_first(), "variable", "cell")


def normalize_fields(cells: DataFrame) -> DataFrame:
    """Every model's fields in one schema.

    Field names become unambiguous (:func:`qualified_name`), the level survives
    only as ``pressure_hpa`` on pressure levels, the forecast's valid time is
    derived from the run and step, missing values are null, and decoder-only
    coordinates are dropped.
    """
    kept = filter_level_types(cells)
    return kept.select(
        "model",
        "init_time",
        "step_hours",
        (F.col("init_time") + F.make_dt_interval(F.lit(0), F.col("step_hours"))).alias("valid_time"),
        "member",
        qualified_name().alias("variable"),
        F.when(F.col("level_type") == "isobaricInhPa", F.col("level")).cast("int").alias("pressure_hpa"),
        "cell",
        nan_to_null("value").alias("value"),
    )


def merge_variables(cells: DataFrame, variables: list[str], keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Align ``variables`` on ``keys`` in one wide row per key.

    A key where any variable holds two different values is left out whole and
    reported with the variable and values.  One aggregation per key: per
    variable ``min``/``max`` of the non-missing values.
    """
    v = nan_to_null("value")
    rows = cells.where(F.col("variable").isin(*variables))
    aggs = []
    for name in variables:
        this = F.col("variable") == name
        aggs += [F.min(F.when(this, v)).alias(f"{name}__lo"), F.max(F.when(this, v)).alias(f"{name}__hi")]
    wide = rows.groupBy(*keys).agg(*aggs)
    bad = None
    for name in variables:
        c = F.coalesce(F.col(f"{name}__lo") < F.col(f"{name}__hi"), F.lit(False))
        bad = c if bad is None else bad | c
    merged = wide.where(~bad).select(*keys, *[F.col(f"{n}__lo").alias(n) for n in variables])
    conflict_entries = F.array(*[
        F.when(F.col(f"{n}__lo") < F.col(f"{n}__hi"),
               F.struct(F.lit(n).alias("variable"), F.col(f"{n}__lo").alias("low"), F.col(f"{n}__hi").alias("high")))
        for n in variables
    ])
    conflicts = wide.where(bad).select(*keys, F.inline(F.filter(conflict_entries, lambda e: e.isNotNull())))
    return merged, conflicts


def merge_surface_and_levels(cells: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Surface fields and pressure fields of a run in one row per key, as two maps.

    ``surface_values`` maps variable to value; ``level_values`` maps
    ``{variable}_{level}`` to value, so surface values are not repeated per
    level.  Null results and conflicting entries stay out of the maps
    (conflicts are returned separately).  A map holds at most one entry per
    field, so collecting it per key is bounded.
    """
    surface = cells.where(F.col("level_type") == "surface").select(
        *keys, F.lit("surface").alias("_side"), F.col("variable").alias("_name"), "value"
    )
    levels = cells.where(F.col("level_type") == "isobaricInhPa").select(
        *keys, F.lit("level").alias("_side"), F.concat_ws("_", "variable", F.col("level").cast("string")).alias("_name"),
        "value",
    )
    merged = merge_values(surface.unionByName(levels), [*keys, "_side", "_name"])
    entry = F.struct(F.col("_name").alias("key"), F.col("value").alias("value"))
    keep = ~F.col("conflict") & F.col("value").isNotNull()
    rows = merged.groupBy(*keys).agg(
        F.collect_list(F.when(keep & (F.col("_side") == "surface"), entry)).alias("_s"),
        F.collect_list(F.when(keep & (F.col("_side") == "level"), entry)).alias("_l"),
    ).select(
        *keys,
        F.map_from_entries(F.array_sort("_s")).alias("surface_values"),
        F.map_from_entries(F.array_sort("_l")).alias("level_values"),
    )
    conflicts = merged.where("conflict").select(*keys, F.col("_name").alias("field"), "low", "high")
    return rows, conflicts


def attach_coordinates(cells: DataFrame, grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells with their latitude and longitude; cells absent from the grid are set aside."""
    coords = grid.select("cell", "latitude", "longitude")
    return cells.join(coords, "cell"), cells.join(coords, "cell", "left_anti")


def dense_grid(axes: DataFrame, cells: DataFrame, group: list[str]) -> DataFrame:
    """Every combination of a group's axis rows (small) with its cells (large).

    ``axes`` holds the group's steps x levels (or steps x variables) and is
    bounded by the model's step and level counts, so adaptive execution
    broadcasts it from its measured size and a group holding most of the cells
    (one hot variable or run) is never funnelled into one task; should it be
    large, the skew-join split takes over.  Each cell row meets only its own
    group's axis rows.
    """
    return cells.join(axes, group)


def stack_levels_steps(cells: DataFrame, run: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Stack each pressure variable's levels and steps into a full block.

    For each run and variable: every combination of its steps, levels and cells,
    with the merged value or null where no row exists.  Conflicting keys are
    returned separately and left out.  Each variable is stacked once, however
    many levels it has.
    """
    run = run or RUN
    p = cells.where(F.col("level_type") == "isobaricInhPa")
    group = [*run, "variable"]
    steps = p.select(*group, "step_hours").distinct()
    levels = p.select(*group, "level").distinct()
    axis_cells = p.select(*group, "cell").distinct()
    axes = steps.join(levels, group)
    grid = dense_grid(axes, axis_cells, group)
    keys = [*group, "step_hours", "level", "cell"]
    merged = merge_values(p, keys)
    stacked = grid.join(merged, keys, "left").where(~F.coalesce(F.col("conflict"), F.lit(False)))
    return stacked.select(*keys, "value"), merged.where("conflict").select(*keys, "low", "high")


def combine_steps(named: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Combine a run's per-step tables: every step x variable x cell, null where absent.

    ``named`` holds :func:`assembled_fields` rows.  Variables are
    ``(variable, pressure_hpa)`` pairs; null pressures match each other.
    """
    keyed = named.withColumn("_p", F.coalesce(F.col("pressure_hpa"), F.lit(-1)))
    steps = keyed.select(*RUN, "step_hours").distinct()
    variables = keyed.select(*RUN, "variable", "pressure_hpa", "_p").distinct()
    axis_cells = keyed.select(*RUN, "cell").distinct()
    grid = dense_grid(steps.join(variables, RUN), axis_cells, RUN)
    keys = [*RUN, "step_hours", "variable", "_p", "cell"]
    merged = merge_values(keyed, keys)
    combined = grid.join(merged, keys, "left").where(~F.coalesce(F.col("conflict"), F.lit(False)))
    out = combined.select(*RUN, "step_hours", "variable", "pressure_hpa", "cell", "value")
    conflicts = merged.where("conflict").join(variables, [*RUN, "variable", "_p"]).select(
        *RUN, "step_hours", "variable", "pressure_hpa", "cell", "low", "high"
    )
    return out, conflicts


def ensemble_stats(cells: DataFrame) -> DataFrame:
    """Mean and population standard deviation over members for every field and cell.

    A member's value merges its rows; a member with two different values makes
    the whole key a conflict, which is left out.  Both aggregations are partial
    aggregates, so hot keys are combined before each shuffle.
    """
    keys = ["init_time", "step_hours", *FIELD, "cell"]
    per_member = merge_values(cells, [*keys, "member"])
    return (
        per_member.groupBy(*keys)
        .agg(
            F.max(F.col("conflict").cast("int")).alias("_bad"),
            F.count("value").alias("members"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std"),
        )
        .where(F.col("_bad") == 0)
        .drop("_bad")
    )


def expected_step_array(model: str | Column, model_steps: dict[str, list[int]]) -> Column:
    """Array of a model's expected steps (empty for an unknown model)."""
    m = F.col(model) if isinstance(model, str) else model
    expr = None
    for name, steps in model_steps.items():
        arr = F.array(*[F.lit(s) for s in steps])
        expr = F.when(m == name, arr) if expr is None else expr.when(m == name, arr)
    return F.coalesce(expr, F.array().cast("array<int>"))


def _expected_pairs(cells: DataFrame, model_steps: dict[str, list[int]]) -> tuple[DataFrame, DataFrame]:
    """Expected (run, field, step) rows and the observed ones.

    Fields are those seen in any run of the model; runs are the model's runs.
    Both are small (runs x fields x steps), so the expected table is built by
    joining runs to fields on the model and exploding the step list.
    """
    runs = cells.select(*RUN).distinct()
    fields = cells.select("model", *FIELD).distinct()
    expected = runs.join(fields, "model").select(
        *RUN, *FIELD, F.explode(expected_step_array("model", model_steps)).alias("step_hours")
    )
    observed = cells.select(*RUN, *FIELD, "step_hours").distinct()
    return expected, observed


def missing_fields(cells: DataFrame, model_steps: dict[str, list[int]] = specs.MODEL_STEPS) -> DataFrame:
    """Per run, fields missing at one or more expected steps, with those steps ascending."""
    expected, observed = _expected_pairs(cells, model_steps)
    missing = expected.join(observed, [*RUN, *FIELD, "step_hours"], "left_anti")
    n_steps = F.size(expected_step_array("model", model_steps))
    return (
        missing.groupBy(*RUN, *FIELD)
        .agg(F.sort_array(F.collect_list("step_hours")).alias("missing_steps"))
        .withColumn("all_missing", F.size("missing_steps") == n_steps)
    )


def run_completeness(cells: DataFrame, model_steps: dict[str, list[int]] = specs.MODEL_STEPS) -> DataFrame:
    """Per run: expected and present field-steps, distinct cells and conflicting keys."""
    expected, observed = _expected_pairs(cells, model_steps)
    coverage = (
        expected.join(observed.withColumn("_seen", F.lit(True)), [*RUN, *FIELD, "step_hours"], "left")
        .groupBy(*RUN)
        .agg(F.count(F.lit(1)).alias("expected"), F.count("_seen").alias("present"))
    )
    cells_per_run = cells.groupBy(*RUN).agg(F.countDistinct("cell").alias("cells"))
    merged = merge_values(cells, [*RUN, *FIELD, "step_hours", "member", "cell"])
    conflicts = merged.groupBy(*RUN).agg(F.count_if("conflict").alias("conflicts"))
    return (
        cells_per_run.join(coverage, RUN, "left")
        .join(conflicts, RUN, "left")
        .select(
            *RUN,
            F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
            F.coalesce("present", F.lit(0)).cast("long").alias("present"),
            (F.coalesce("expected", F.lit(0)) - F.coalesce("present", F.lit(0))).cast("long").alias("missing"),
            ((F.coalesce("expected", F.lit(0)) - F.coalesce("present", F.lit(0))) == 0).alias("complete"),
            F.col("cells").cast("long").alias("cells"),
            F.coalesce("conflicts", F.lit(0)).cast("long").alias("conflicts"),
        )
    )


def pack_tiles(cells: DataFrame, block_size: int = 100) -> tuple[DataFrame, DataFrame]:
    """Pack each field's cells into dense blocks of ``block_size`` values, gaps null.

    A tile is one field and block ``cell div block_size``.  Values merge per
    field and cell; a tile holding a conflicting cell is set aside.  A tile
    collects at most ``block_size`` entries, so the group is bounded.
    """
    field = [*RUN, "step_hours", "member", *FIELD]
    merged = merge_values(cells, [*field, "cell"])
    tiles = merged.groupBy(*field, F.floor(F.col("cell") / block_size).alias("block")).agg(
        F.max(F.col("conflict").cast("int")).alias("_bad"),
        F.map_from_entries(
            F.collect_list(F.struct(F.pmod(F.col("cell"), F.lit(block_size)).alias("k"), F.col("value").alias("v")))
        ).alias("_m"),
    )
    values = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(block_size - 1).cast("long")),
                         lambda i: F.element_at(F.col("_m"), i))
    good = tiles.where(F.col("_bad") == 0).select(*field, "block", values.alias("values"))
    bad = tiles.where(F.col("_bad") == 1).select(*field, "block")
    return good, bad


def unpack_tiles(tiles: DataFrame, block_size: int = 100) -> DataFrame:
    """Inverse of :func:`pack_tiles`: non-null cell values of each tile."""
    keys = [c for c in tiles.columns if c not in ("block", "values")]
    return (
        tiles.select(*keys, "block", F.posexplode("values").alias("_i", "value"))
        .where(F.col("value").isNotNull())
        .select(*keys, (F.col("block") * block_size + F.col("_i")).alias("cell"), "value")
    )
