"""Versioned archives: whole commits, earlier versions, merged pieces, and readings merged in any order."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from sunvault.plans import history
from sunvault.sources import versions
from sunvault.sources.tables import SCHEMAS


def content(df):
    return sorted(tuple(r) for r in df.select("window", "n").collect())


def test_versions_stay_as_they_were_committed(spark):
    root = tempfile.mkdtemp(prefix="sunvault-versions-")
    assert versions.latest_version(spark, root) == 0 and content(versions.read_version(spark, root, "n int")) == []
    want, seen = [], {}
    for k in range(1, 7):
        batch = [(f"w{w}", 10 * k + w) for w in range(k % 3 + 1)]
        opened = versions.read_version(spark, root, "n int")
        assert versions.commit(spark.createDataFrame(batch, "window string, n int"), root, "n int", merge_from=3) == k
        # A reader that opened the archive before the commit still sees all of the version that it opened.
        assert content(opened) == sorted(want)
        want = want + batch
        seen[k] = sorted(want)
    assert {k: content(versions.read_version(spark, root, "n int", k)) for k in seen} == seen
    pieces = versions.read_log(spark, root).where("version = 6").groupBy("window").count().collect()
    assert all(r["count"] < 3 for r in pieces)
    versions.commit(spark.createDataFrame([("w1", 0)], "window string, n int"), root, "n int", replace=True)
    assert content(versions.read_version(spark, root, "n int")) == sorted([r for r in want if r[0] != "w1"] + [("w1", 0)])
    assert content(versions.read_version(spark, root, "n int", windows=["w1"])) == [("w1", 0)]


def test_a_commit_without_rows_is_a_version(spark):
    root = tempfile.mkdtemp(prefix="sunvault-versions-")
    nothing = spark.createDataFrame([], "window string, n int")
    assert [versions.commit(nothing, root, "n int") for _ in range(2)] == [1, 2]
    assert versions.commit(spark.createDataFrame([("a", 1)], "window string, n int"), root, "n int") == 3
    assert content(versions.read_version(spark, root, "n int", 2)) == [] and content(versions.read_version(spark, root, "n int")) == [("a", 1)]


def test_an_interrupted_commit_is_invisible(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="sunvault-versions-")
    rows = spark.createDataFrame([("a", 1)], "window string, n int")
    versions.commit(rows, root, "n int")
    files = len(os.listdir(f"{root}/data"))

    def lost(*args, **kwargs):
        raise RuntimeError("the writer is gone")

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "createDataFrame", lost)
        with pytest.raises(RuntimeError):
            versions.commit(rows, root, "n int")
    assert len(os.listdir(f"{root}/data")) == files + 1
    assert versions.latest_version(spark, root) == 1 and content(versions.read_version(spark, root, "n int")) == [("a", 1)]
    assert versions.commit(rows, root, "n int") == 2
    assert content(versions.read_version(spark, root, "n int")) == [("a", 1), ("a", 1)]


def test_history_is_the_same_in_any_order_of_arrival(spark):
    # Made-up readings: values that change, change back, go missing, and are fetched twice at once.
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 31)
    rows = [
        (rng.randrange(3), f"2024-0{rng.choice([1, 2])}-01 12:0{rng.randrange(2) * 5}:00", rng.choice([1.0, 2.0, None, float("nan")]),
         rng.choice([5, 30]), start + dt.timedelta(days=rng.randrange(12)))
        for _ in range(250)
    ]
    systems = spark.createDataFrame([(i, "Passiv", 50.0, 0.0, 1.0, None, None) for i in range(3)], SCHEMAS["pv_systems"])

    def merged(parts):
        root = tempfile.mkdtemp(prefix="sunvault-history-")
        for part in parts:
            history.merge_readings(spark.createDataFrame(part, SCHEMAS["pv_readings"]), systems, root)
        return root

    whole = merged([rows])
    want = history.reading_history(spark, whole)
    rng.shuffle(rows)
    piecemeal = merged([rows[:100], rows[50:180], [], rows[180:]])
    assert want.exceptAll(history.reading_history(spark, piecemeal)).count() == 0
    assert want.count() == history.reading_history(spark, piecemeal).count() > 0
    for day in (0, 5, 20):
        when = start + dt.timedelta(days=day)
        known = {}
        for ss_id, date, value, period, fetched in sorted(rows, key=lambda r: (r[4], r[2] if r[2] == r[2] and r[2] is not None else -1)):
            if fetched <= when:
                known[period, ss_id, date] = None if value != value else value
        got = history.known_at(spark, whole, when.replace(tzinfo=dt.timezone.utc)).withColumn("date", F.date_format("datetime_GMT", "yyyy-MM-dd HH:mm:ss"))
        rows_then = got.select("period_mins", "ss_id", "date", "generation_wh").collect()
        assert len(rows_then) == len(known) and {tuple(r[:3]): r[3] for r in rows_then} == known


def test_only_touched_windows_are_rebuilt(spark):
    systems = spark.createDataFrame([(1, "Passiv", 50.0, 0.0, 1.0, None, None)], SCHEMAS["pv_systems"])
    root = tempfile.mkdtemp(prefix="sunvault-history-")
    fetched = dt.datetime(2024, 3, 1)
    first = [(1, f"2024-0{m}-05 00:00:00", 1.0, 5, fetched) for m in (1, 2)]
    history.merge_readings(spark.createDataFrame(first, SCHEMAS["pv_readings"]), systems, root)
    late = [(1, "2024-01-05 00:00:00", 3.0, 5, fetched + dt.timedelta(days=1))]
    assert history.merge_readings(spark.createDataFrame(late, SCHEMAS["pv_readings"]), systems, root) == ["2024-01-5min"]
    log = {(r["version"], r["window"]): r["piece"] for r in versions.read_log(spark, root).collect()}
    assert log[1, "2024-02-5min"] == log[2, "2024-02-5min"] and log[1, "2024-01-5min"] != log[2, "2024-01-5min"]
