"""Solar reading operators: owner selection, UTC stamping, windows and feed parsing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunvault import specs
from sunvault.functions import timeops


def select_owner_systems(systems: DataFrame, owner: str = specs.PV_OWNER) -> DataFrame:
    """Systems whose ``owner_name`` equals ``owner`` exactly; null never matches."""
    return systems.where(F.col("owner_name") == F.lit(owner))


def owner_readings(readings: DataFrame, systems: DataFrame, owner: str = specs.PV_OWNER) -> DataFrame:
    """Readings of the owner's systems, each reading once however often a system is listed.

    A left semi join never multiplies rows, so duplicated listings need no
    de-duplication (and no shuffle) first.  The system list is a dimension
    table; Spark broadcasts it up to ``spark.sql.autoBroadcastJoinThreshold``.
    """
    owned = select_owner_systems(systems, owner).select("ss_id")
    return readings.join(owned, "ss_id", "left_semi")


def localize_utc(readings: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``datetime_GMT`` (the naive date read as UTC, unshifted) and ``accepted``."""
    return readings.withColumn("datetime_GMT", timeops.parse_naive_utc(date_col)).withColumn(
        "accepted", F.col("datetime_GMT").isNotNull()
    )


def rejected_dates(readings: DataFrame, date_col: str = "date") -> DataFrame:
    """Readings whose date is set aside, with the reason."""
    d = F.col(date_col)
    reason = (
        F.when(d.isNull(), "missing")
        .when(d.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})$"), "zone_suffix")
        .otherwise("unparsable")
    )
    return (
        readings.where(timeops.parse_naive_utc(date_col).isNull())
        .withColumn("reason", reason)
    )


def assign_windows(readings: DataFrame, ts_col: str = "datetime_GMT") -> DataFrame:
    """Label rows with the monthly, Sunday-weekly and yearly archive windows holding them."""
    return (
        readings.withColumn("month_start", timeops.month_start(ts_col))
        .withColumn("week_start", timeops.week_start_sunday(ts_col))
        .withColumn("year_start", timeops.year_start(ts_col))
    )


def prepared_owner_readings(
    readings: DataFrame, systems: DataFrame, period_mins: int, owner: str = specs.PV_OWNER
) -> DataFrame:
    """Owner readings of one feed period with accepted dates, stamped UTC and month-labelled."""
    kept = readings.where(F.col("period_mins") == period_mins)
    stamped = owner_readings(kept, systems, owner).withColumn(
        "datetime_GMT", timeops.parse_naive_utc("date")
    )
    return stamped.where(F.col("datetime_GMT").isNotNull()).withColumn(
        "month_start", timeops.month_start("datetime_GMT")
    )


def in_window(ts: str | Column, start: datetime, end: datetime) -> Column:
    """True when ``ts`` lies in the half-open window ``[start, end)``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= F.lit(start)) & (c < F.lit(end))


def reuse_or_fetch(existing: DataFrame, incoming: DataFrame, window_col: str = "window_start") -> DataFrame:
    """Merge new rows into an archive where a stored window wins whole.

    Only windows with no stored row take incoming rows.  The stored windows are
    one row per window (bounded by the calendar), so they are broadcast; a shuffle
    on the window key alone would put a whole month in one task.
    """
    stored = existing.select(window_col).distinct()
    fresh = incoming.join(F.broadcast(stored), window_col, "left_anti")
    return existing.withColumn("source", F.lit("existing")).unionByName(
        fresh.withColumn("source", F.lit("incoming"))
    )


# --- Reading feed -------------------------------------------------------------------------


def triage_responses(responses: DataFrame) -> DataFrame:
    """Classify each response: ``http_error``, one of the feed's error messages, or ``ok``."""
    outcome = F.when(F.col("status") != 200, F.lit("http_error"))
    for message, label in specs.FEED_ERRORS:
        outcome = outcome.when(F.coalesce(F.col("body").contains(message), F.lit(False)), F.lit(label))
    return responses.withColumn("outcome", outcome.otherwise(F.lit("ok")))


def _csv_layout(body: Column) -> tuple[Column, Column]:
    """Non-empty lines (trailing carriage returns removed) and header field names."""
    lines = F.filter(
        F.transform(F.split(body, "\n"), lambda ln: F.regexp_replace(ln, "\r$", "")),
        lambda ln: ln != "",
    )
    header = F.split(F.try_element_at(lines, F.lit(1)), ",", -1)
    return lines, header


def _csv_problem(lines: Column, header: Column, fields: tuple[str, ...]) -> Column:
    """Why a body can't be parsed; null if it can."""
    missing_field = F.lit(False)
    for name in fields:
        missing_field = missing_field | ~F.array_contains(header, name)
    data = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    ragged = F.exists(data, lambda ln: F.size(F.split(ln, ",", -1)) != F.size(header))
    return (
        F.when(lines.isNull(), "no_body")
        .when(F.size(lines) == 0, "no_header")
        .when(missing_field, "missing_column")
        .when(ragged, "field_count")
    )


def parse_csv_bodies(
    responses: DataFrame, fields: tuple[str, ...] = ("ss_id", "date", "generation_wh"),
    optional: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split usable CSV bodies into one row per data line.

    Returns ``(rows, rejects)``.  A body is rejected when its header lacks a
    required field or a data line has another field count.  Fields are located
    by header name; empty fields become null and are kept as text, to be typed
    by the caller.  Each body is parsed within its own row, so the work spreads
    over all tasks without a shuffle.
    """
    lines, header = _csv_layout(F.col("body"))
    data = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    body = responses.select(
        "request_id",
        _csv_problem(lines, header, fields).alias("reason"),
        header.alias("_header"),
        data.alias("_data"),
    )
    rejects = body.where(F.col("reason").isNotNull()).select("request_id", "reason")
    exploded = body.where(F.col("reason").isNull()).select(
        "request_id", "_header", F.posexplode("_data").alias("_pos", "_line")
    )
    parts = F.split(F.col("_line"), ",", -1)
    cols = [F.col("request_id"), (F.col("_pos") + 1).cast("int").alias("line_number")]
    for name in fields + optional:
        idx = F.array_position(F.col("_header"), name).cast("int")
        raw = F.when(idx > 0, F.element_at(parts, idx))
        cols.append(F.when(raw != "", raw).alias(name))
    return exploded.select(*cols), rejects


def typed_readings(rows: DataFrame) -> DataFrame:
    """Type parsed feed fields: integer id, decimal generation, date kept as text."""
    out = rows.withColumn("ss_id", F.expr("try_cast(ss_id as bigint)")).withColumn(
        "generation_wh", F.expr("try_cast(generation_wh as double)")
    )
    if "flag" in rows.columns:
        out = out.withColumn("flag", F.expr("try_cast(flag as int)"))
    return out


def ingest_csv_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reading rows of the usable responses, and the rejected bodies with a reason."""
    ok = triage_responses(responses).where(F.col("outcome") == "ok")
    rows, rejects = parse_csv_bodies(ok)
    return typed_readings(rows), rejects


def union_chunks(chunks: list[DataFrame]) -> DataFrame:
    """Stack parsed chunks by column name; duplicates stay, absent columns become null."""
    out = chunks[0]
    for chunk in chunks[1:]:
        out = out.unionByName(chunk, allowMissingColumns=True)
    return out


def with_usability(responses: DataFrame) -> DataFrame:
    """Triage responses further: an ``ok`` one whose body can't be parsed is ``unparsable``.  A header alone will do."""
    lines, header = _csv_layout(F.col("body"))
    problem = _csv_problem(lines, header, ("ss_id", "date", "generation_wh"))
    outcome = F.when((F.col("outcome") == "ok") & problem.isNotNull(), "unparsable").otherwise(F.col("outcome"))
    return triage_responses(responses).withColumn("outcome", outcome)


def refetch_plan(responses: DataFrame) -> DataFrame:
    """Feed requests without any usable answer, with their endpoint, number of tries and outcomes.

    A request is a period and its time range.  Requests of unsupported periods are left out.
    """
    known = with_usability(responses.where(F.col("period_mins").isin(*specs.FEED_ENDPOINTS)))
    request = ["period_mins", "start_at", "end_at"]
    tried = known.select(*request, "outcome").groupBy(*request).agg(
        F.count(F.lit(1)).alias("tries"),
        F.sort_array(F.collect_set("outcome")).alias("outcomes"),
    )
    endpoint = F.lit(None).cast("string")
    for period, path in specs.FEED_ENDPOINTS.items():
        endpoint = F.when(F.col("period_mins") == period, path).otherwise(endpoint)
    return tried.where(~F.array_contains("outcomes", "ok")).select(*request, endpoint.alias("endpoint"), "tries", "outcomes")


def gap_ranges(covered: DataFrame, start: datetime, end: datetime, keys: DataFrame) -> DataFrame:
    """The fewest half-open ranges ``start_at`` to ``end_at`` of a span that no range of ``covered`` covers, for each of ``keys``.

    ``covered`` has the columns of ``keys``, ``start_at`` and ``end_at``; its ranges may overlap, repeat or reach beyond the span.  They are cut at midnight,
    so that each day finds its own gaps whatever a key's number of ranges.  Only gaps that touch midnight, two a day at most, are then joined across days.
    """
    key = keys.columns
    day = F.make_dt_interval(F.lit(1))
    low, high = F.lit(start), F.lit(end)
    days = F.sequence(F.date_trunc("day", low), F.date_trunc("day", high), day)
    # An empty range at the start of each day stands for days that nothing covers.
    calendar = keys.select(*key, F.explode(days).alias("day")).select("*", F.col("day").alias("start_at"), F.col("day").alias("end_at"))
    cut = covered.select(*key, F.greatest("start_at", low).alias("start_at"), F.least("end_at", high).alias("end_at")).where("start_at < end_at").distinct()
    dealt = cut.withColumn("day", F.explode(F.sequence(F.date_trunc("day", "start_at"), F.date_trunc("day", "end_at"), day)))
    in_day = dealt.unionByName(calendar).select(
        *key, "day", F.greatest("start_at", "day", low).alias("start_at"), F.least("end_at", F.col("day") + day).alias("end_at")
    )
    order = Window.partitionBy(*key, "day").orderBy("start_at", "end_at")
    reach = F.max(F.greatest("end_at", "start_at")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    following = F.coalesce(F.lead("start_at").over(order), F.least(F.col("day") + day, high))
    gaps = in_day.select(*key, reach.alias("start_at"), following.alias("end_at")).where("start_at < end_at")

    at_midnight = (F.col("start_at") == F.date_trunc("day", "start_at")) | (F.col("end_at") == F.date_trunc("day", "end_at"))
    along = Window.partitionBy(*key).orderBy("start_at")
    parts = gaps.where(at_midnight).withColumn("new", F.coalesce(F.col("start_at") != F.lag("end_at").over(along), F.lit(True)).cast("int"))
    joined = parts.withColumn("run", F.sum("new").over(along)).groupBy(*key, "run").agg(F.min("start_at").alias("start_at"), F.max("end_at").alias("end_at"))
    return gaps.where(~at_midnight).unionByName(joined.drop("run"))


def feed_gap_ranges(responses: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """The fewest ranges to fetch for which no response of a feed period was usable.

    Requests count if both bounds are real times like ``2024-01-31T12:00:00`` and the end is later.
    """
    bounds = [F.when(F.substring(c, 11, 1) == "T", timeops.parse_naive_utc(c)).alias(c) for c in ("start_at", "end_at")]
    usable = with_usability(responses).where("outcome = 'ok'").select("period_mins", *bounds).where("start_at < end_at")
    periods = responses.sparkSession.createDataFrame([(p,) for p in specs.PV_PERIODS], "period_mins int")
    known = usable.where(F.col("period_mins").isin(*specs.PV_PERIODS))
    return gap_ranges(known, start, end, periods)


def stale_windows(readings: DataFrame, systems: DataFrame, stored_before: datetime, owner: str = specs.PV_OWNER) -> DataFrame:
    """Stored monthly windows of both feeds that later rows add to or correct.

    Rows fetched before ``stored_before`` are in the archive.  ``added`` counts readings that only later rows have,
    ``changed`` those to which later rows give a value the archive lacks; NaN and null are one value.  Values are reduced to one
    row each before they meet, so a reading sent many times is no burden.
    """
    rows = owner_readings(readings.where(F.col("period_mins").isin(*specs.PV_PERIODS)), systems, owner).select(
        "period_mins",
        "ss_id",
        timeops.parse_naive_utc("date").alias("datetime_GMT"),
        F.nanvl("generation_wh", F.lit(None).cast("double")).alias("value"),
        (F.col("fetched_at") < F.lit(stored_before)).alias("stored"),
    ).where(F.col("datetime_GMT").isNotNull())
    reading = ["period_mins", "ss_id", "datetime_GMT"]
    values = rows.groupBy(*reading, "value").agg(F.bool_or("stored").alias("stored"), F.bool_or(~F.col("stored")).alias("new"))
    each = values.groupBy(*reading).agg(
        F.bool_or("stored").alias("stored"),
        F.bool_or("new").alias("new"),
        F.bool_or(F.col("new") & ~F.col("stored")).alias("revised"),
    )
    return each.groupBy("period_mins", timeops.month_start("datetime_GMT").alias("window_start")).agg(
        F.bool_or("stored").alias("_stored"),
        F.count_if(F.col("new") & ~F.col("stored")).alias("added"),
        F.count_if(F.col("stored") & F.col("revised")).alias("changed"),
    ).where("_stored and (added > 0 or changed > 0)").drop("_stored")


def request_windows(ranges: DataFrame, now: datetime) -> DataFrame:
    """Feed request ticks for ranges ``(period_mins, window_start, window_end)``.

    Ranges ending or starting after ``now``, empty ranges and unsupported periods
    give no rows.  Both bounds round up to the period; ticks are half-open
    ``[tick, tick + period)`` strictly before the rounded end.
    """
    p = F.col("period_mins")
    valid = ranges.where(
        (F.col("window_start") <= F.lit(now))
        & (F.col("window_end") <= F.lit(now))
        & (F.col("window_end") > F.col("window_start"))
        & p.isin(*specs.PV_PERIODS)
    )
    p_us = p.cast("long") * F.lit(60_000_000)
    first = F.unix_micros(timeops.ceil_to_period("window_start", p))
    last = F.unix_micros(timeops.ceil_to_period("window_end", p))
    n = ((last - first) / p_us).cast("long")
    ticks = valid.select(
        "period_mins", "window_start", first.alias("_first"), p_us.alias("_p"), n.alias("_n")
    ).where(F.col("_n") > 0)
    return ticks.select(
        "period_mins",
        "window_start",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("_i"),
        "_first",
        "_p",
    ).select(
        "period_mins",
        "window_start",
        F.timestamp_micros(F.col("_first") + F.col("_i") * F.col("_p")).alias("start_at"),
        F.timestamp_micros(F.col("_first") + (F.col("_i") + 1) * F.col("_p")).alias("end_at"),
    )
