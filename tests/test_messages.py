"""Decoded forecast messages: merging, tiles, areas and sites, on small grids built by the tests."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from sunvault.operators import messages
from sunvault.plans import forecast as plans
from sunvault.sources.tables import SCHEMAS

RUN = datetime(2024, 1, 1)


def message(number, values, step=0, variable="t_2m", ny=2, nx=3, lat=50.0, lon=0.0, step_lat=1.0, level_type="surface", model="icon_eu"):
    return (number, model, variable, variable, "instant", level_type, 500 if level_type == "isobaricInhPa" else 0, RUN, step, RUN,
            ny, nx, lat, lon, step_lat, 1.0, values)


@pytest.fixture
def decoded(spark):
    return lambda rows: spark.createDataFrame(rows, SCHEMAS["decoded_fields"])


def values(df):
    return {(r["y"], r["x"]): r["value"] for r in df.where("not conflict").collect()}


def test_messages_issued_again_fill_gaps_and_conflicts_are_set_aside(decoded):
    first = message(1, [1.0, None, 3.0, 4.0, float("nan"), 6.0])
    again = message(2, [1.0, 2.0, 3.5, None, None, 6.0])
    cut_off = message(3, [9.0])
    merged = messages.merged_points(messages.named_messages(decoded([first, first, again, cut_off])))
    assert values(merged) == {(0, 0): 1.0, (0, 1): 2.0, (1, 0): 4.0, (1, 1): None, (1, 2): 6.0}
    assert [(r["low"], r["high"]) for r in merged.where("conflict").collect()] == [(3.0, 3.5)]


def test_a_field_issued_once_is_kept_as_it_is_whatever_its_copies(decoded):
    one = message(1, [1.0, None, 3.0, 4.0, 5.0, 6.0], level_type="isobaricInhPa")
    merged = messages.merged_points(messages.named_messages(decoded([one, one])))
    assert merged.count() == 6
    assert values(merged)[(0, 1)] is None


def test_tiles_unpack_to_the_values_they_were_packed_from(decoded):
    rows = [message(s, [float(s * 1000 + i) if i % 7 else None for i in range(23 * 20)], step=s, ny=23, nx=20) for s in (0, 36, 37)]
    tiles = messages.pack_grid_tiles(messages.named_messages(decoded(rows)))
    assert {len(r["values"]) for r in tiles.collect()} == {37 * 21 * 18}
    assert tiles.count() == 8
    found = {(r["step_hours"], r["y"], r["x"]): r["value"] for r in messages.unpack_grid_tiles(tiles).collect()}
    assert found == {(s, i // 20, i % 20): s * 1000 + i for s in (0, 36, 37) for i in range(23 * 20) if i % 7}


def test_sites_read_their_nearest_point(spark, decoded):
    sites = [(1, 50.4, 1.6), (1, 50.4, 1.6), (2, 50.5, 0.5), (3, 52.6, 0.0), (4, 49.5, 2.5), (5, None, 0.0), (6, float("nan"), 0.0)]
    systems = spark.createDataFrame(sites, "ss_id long, latitude_rounded double, longitude_rounded double")
    for step, first in ((1.0, 50.0), (-1.0, 51.0)):
        grid = [float(i) for i in range(6)]
        rows = messages.site_forecasts(messages.named_messages(decoded([message(1, grid, lat=first, step_lat=step)])), systems).collect()
        found = {r["ss_id"]: (r["latitude"], r["longitude"], r["value"]) for r in rows}
        south = 0 if step > 0 else 3
        assert len(rows) == 3
        assert found == {1: (50.0, 2.0, south + 2), 2: (50.0, 0.0, south), 4: (50.0, 2.0, south + 2)}


def test_fields_are_read_once_for_all_sites_of_a_spot(spark, decoded):
    sites = [(i, 50.0 + i % 4 / 10, 1.0 + i % 3 / 10) for i in range(60)] + [(60, 51.0, 1.0)]
    systems = spark.createDataFrame(sites, "ss_id long, latitude_rounded double, longitude_rounded double")
    fields = messages.named_messages(decoded([message(s, [float(s)] * 6, step=s) for s in range(20)]))
    forecasts = messages.spot_forecasts(fields, messages.site_spots(fields, systems))
    assert forecasts.count() == 2 * 20
    found = messages.site_forecasts(fields, systems).collect()
    assert {(r["ss_id"], r["step_hours"], r["value"]) for r in found} == {(i, s, float(s)) for i in range(61) for s in range(20)}
    assert len(found) == 61 * 20


def test_sites_take_the_best_point_among_several_grids(spark, decoded):
    draw = random.Random(3)
    grids = {"whole": (3, 50.0, 0.0), "shifted": (3, 50.25, 0.4), "part": (2, 50.0, 0.0)}
    given = [(0, "whole"), (1, "shifted"), (2, "whole"), (2, "shifted"), (3, "whole"), (3, "part"), (4, "part"), (4, "shifted"), (4, "whole")]
    rows, points = [], {}
    for number, (step, grid) in enumerate(given):
        nx, lat, lon = grids[grid]
        cells = [draw.choice([None, 1.0, 2.0]) for _ in range(2 * nx)]
        rows.append(message(number, cells, step=step, nx=nx, lat=lat, lon=lon))
        for i, value in enumerate(cells):
            points.setdefault(step, {}).setdefault((lat + i // nx, lon + i % nx, i // nx, i % nx), set()).add(value)
    sites = [(i, 50 + draw.randrange(9) / 8, draw.randrange(16) / 8) for i in range(50)]
    systems = spark.createDataFrame(sites, "ss_id long, latitude_rounded double, longitude_rounded double")
    expected = set()
    for site, lat, lon in sites:
        for step, held in points.items():
            best = min(held, key=lambda p: (abs(lat - p[0]), abs(lon - p[1]), p))
            known = held[best] - {None}
            expected.add((site, step, *best[:2], known.pop() if len(known) == 1 else None))
    found = messages.site_forecasts(messages.named_messages(decoded(rows)), systems).collect()
    assert len(found) == len(expected)
    assert {(r["ss_id"], r["step_hours"], r["latitude"], r["longitude"], r["value"]) for r in found} == expected


def test_stored_regions_stay_and_months_without_data_are_not_stored(spark, decoded, tmp_path):
    root = str(tmp_path / "regions")
    plans.regional_archive(messages.named_messages(decoded([])), root)
    first = messages.named_messages(decoded([message(1, [1.0] * 6, lon=359.0)]))
    stored = plans.regional_archive(first, root)
    assert {(r["area"], r["longitude"]) for r in stored.collect()} == {("uk", -1.0), ("west-europe", -1.0)} | {
        (area, x) for area in ("uk", "west-europe") for x in (0.0, 1.0)
    }
    changed = messages.named_messages(decoded([message(1, [2.0] * 6, lon=359.0)]))
    assert {r["value"] for r in plans.regional_archive(changed, root).collect()} == {1.0}
