"""Forecast errors, and the choice of the newest forecast at hand, against plain searches."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from sunvault.operators import skill

START = datetime(2024, 1, 1)
HOUR = timedelta(hours=1)


def test_errors_against_later_runs(spark):
    schema = "init_time timestamp, step_hours int, variable string, pressure_hpa int, cell long, value float"
    rows = [
        (START, 0, "t", None, 1, 5.0), (START, 6, "t", None, 1, 12.0), (START, 6, "t", None, 2, 9.0), (START, 6, "t", 500, 1, 9.0),
        (START + 6 * HOUR, 0, "t", None, 1, 10.0), (START + 6 * HOUR, 0, "t", None, 2, 10.0), (START + 6 * HOUR, 0, "t", 500, 1, None),
        (START, 7, "t", None, 1, 1.0),
    ]
    found = skill.forecast_skill(spark.createDataFrame(rows, schema), ["variable", "pressure_hpa"], ["cell"]).collect()
    assert [tuple(r) for r in found] == [("t", None, 6, 2, 0.5, 1.5, 2.5 ** 0.5)]
    assert skill.forecast_skill(spark.createDataFrame([], schema), ["variable", "pressure_hpa"], ["cell"]).count() == 0


def test_newest_forecast_at_hand(spark):
    draw = random.Random(5)
    # Runs and steps at odd times, so that neither lies on a fixed grid.
    forecasts = sorted({
        (site, START + draw.randrange(60) * HOUR, draw.randrange(0, 12), variable) for site in (1, 2) for variable in ("t", "u") for _ in range(150)
    })
    rows = [(s, 50.0 + p, 0.0, i, i + h * HOUR, v, None if (h + p) % 5 == 0 else float(h)) for s, i, h, v in forecasts for p in (0, 1)]
    readings = [(5, s, START + timedelta(minutes=5 * draw.randrange(900)), 1.0) for s in (1, 2, 3) for _ in range(200)]
    readings = sorted({*readings, *((5, 1, i + 3 * HOUR, 1.0) for _, i, _, _ in forecasts)})
    weather = skill.weather_at_sites(spark.createDataFrame(
        rows, "ss_id long, latitude_rounded double, longitude_rounded double, init_time timestamp, valid_time timestamp, variable string, value float"
    ))
    given = spark.createDataFrame(readings, "period_mins int, ss_id long, datetime_GMT timestamp, generation_wh double")
    found = {
        (r["ss_id"], r["latitude_rounded"], r["datetime_GMT"]): (r["init_time"], r["valid_time"], r["weather"])
        for r in skill.pair_with_forecasts(given, weather).collect()
    }
    expected = {}
    for _, site, at, _ in readings:
        for latitude in (50.0, 51.0):
            suits = [(r[3], r[4]) for r in rows if r[0] == site and r[1] == latitude and r[3] + 3 * HOUR <= at and at - 3 * HOUR < r[4] <= at]
            if suits:
                values = {r[5]: r[6] for r in rows if (r[0], r[1], r[3], r[4]) == (site, latitude, *max(suits)) and r[6] is not None}
                expected[site, latitude, at] = (*max(suits), values)
    assert len(expected) > 300
    assert found == expected


def test_sites_share_the_weather_of_their_spot(spark):
    weather = skill.weather_at_sites(spark.createDataFrame(
        [("north", START, START + h * HOUR, "t", float(h)) for h in (3, 6)],
        "spot string, init_time timestamp, valid_time timestamp, variable string, value float",
    ), ["spot"])
    readings = [(5, s, 50.0, float(s), "south" if s == 3 else "north", START + h * HOUR, 1.0) for s in (1, 2, 3) for h in (2, 4, 7)]
    given = spark.createDataFrame(
        readings, "period_mins int, ss_id long, latitude_rounded double, longitude_rounded double, spot string, datetime_GMT timestamp, generation_wh double"
    )
    found = skill.pair_with_forecasts(given, weather, place=["spot"]).collect()
    assert sorted((r["ss_id"], r["longitude_rounded"], r["datetime_GMT"], r["weather"]["t"]) for r in found) == [
        (s, float(s), START + h * HOUR, t) for s in (1, 2) for h, t in ((4, 3.0), (7, 6.0))
    ]
