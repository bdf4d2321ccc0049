"""How well forecasts did, and which forecast was at hand when something was measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SITE = ["ss_id", "latitude_rounded", "longitude_rounded"]
READING = ["period_mins", "datetime_GMT", "generation_wh"]


def _hours(hours: Column | int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(hours) if isinstance(hours, int) else hours)


def forecast_skill(values: DataFrame, field: list[str], place: list[str]) -> DataFrame:
    """Bias, mean absolute and root mean square error of forecasts, per ``field`` and lead time.

    ``values`` holds one ``value`` at most per run (``init_time``), ``step_hours``, ``field`` and ``place``.  The truth for a time is
    what the run that starts then has at step 0.  Values of times without a truth, and missing values, don't count.
    Errors are summed up before the last shuffle, which carries a few numbers per field and step.
    """
    key = [*field, *place]
    known = values.where(F.col("value").isNotNull()).withColumn("value", F.col("value").cast("double"))
    truth = known.where("step_hours = 0").select(*[F.col(c).alias(f"_{c}") for c in key], F.col("init_time").alias("_at"), F.col("value").alias("_truth"))
    ahead = known.where("step_hours > 0").withColumn("_valid", F.col("init_time") + _hours(F.col("step_hours")))
    same = [ahead[c].eqNullSafe(truth[f"_{c}"]) for c in key]
    error = F.col("value") - F.col("_truth")
    return ahead.join(truth, [ahead["_valid"] == truth["_at"], *same]).groupBy(*field, "step_hours").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")
    )


def weather_at_sites(forecasts: DataFrame, place: list[str] = SITE) -> DataFrame:
    """One row per ``place``, run and valid time, with a map ``weather`` from variable to value; missing values are left out."""
    entry = F.when(F.col("value").isNotNull(), F.struct("variable", "value"))
    return forecasts.groupBy(*place, "init_time", "valid_time").agg(F.map_from_entries(F.collect_list(entry)).alias("weather"))


def pair_with_forecasts(
    readings: DataFrame, weather: DataFrame, delay_hours: int = 3, valid_hours: int = 3, place: list[str] = SITE
) -> DataFrame:
    """Each reading with the newest forecast for its site that was available when it was taken.

    ``weather`` is given per ``place``, which may be one that many sites share.  It meets the readings by those columns of
    ``place`` that they have.  Readings without a site's position get it from ``weather``.

    A run is available ``delay_hours`` after its start, and what it says of a time holds for ``valid_hours`` from then on.  Of the newest
    run that suits, the latest valid time counts.  Readings without a suitable forecast are left out.

    Runs that a newer one replaces for all of a valid time's readings are dropped first.  Readings and forecasts then meet by
    place and stretch of time, so no place's whole history comes together in one task.
    """
    stretch = valid_hours * 3600

    def number(at: Column, shift: int = 0) -> Column:
        return F.floor((F.unix_micros(at) + shift) / (stretch * 1_000_000))

    ready = F.col("init_time") + _hours(delay_hours)
    # Of the runs that are ready before the valid time, only the newest can be the best one.
    later = F.when(ready > F.col("valid_time"), F.col("init_time"))
    useful = weather.where(ready < F.col("valid_time") + _hours(valid_hours)).groupBy(*place, "valid_time", later.alias("_later")).agg(
        F.max_by(F.struct("init_time", "weather"), "init_time").alias("_run")
    )
    last = stretch * 1_000_000 - 1
    spread = useful.select(
        *place, "valid_time", "_run.*", F.explode(F.sequence(number(F.col("valid_time")), number(F.col("valid_time"), last))).alias("_stretch")
    )
    at = F.col("datetime_GMT")
    site = [c for c in dict.fromkeys([*SITE, *place]) if c in readings.columns]
    shared = [c for c in place if c in site]
    met = readings.select(*site, *READING, number(at).alias("_stretch")).join(spread, [*shared, "_stretch"]).where(
        (F.col("valid_time") <= at) & (at < F.col("valid_time") + _hours(valid_hours)) & (ready <= at)
    )
    best = met.groupBy("_stretch", *dict.fromkeys([*shared, *SITE]), *READING).agg(
        F.max_by(F.struct("init_time", "valid_time", "weather"), F.struct("init_time", "valid_time")).alias("_best")
    )
    return best.select("period_mins", *SITE, *READING[1:], "_best.*")
