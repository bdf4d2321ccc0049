"""Reading feed: response triage and CSV body parsing on hand-made bodies."""

from __future__ import annotations

import datetime as dt

from sunvault.operators import pv

SCHEMA = "request_id bigint, period_mins int, start_at string, end_at string, status int, body string"


def responses(spark, rows):
    return spark.createDataFrame(
        [(i, 5, "2024-01-01T00:00:00", "2024-01-01T00:05:00", status, body) for i, status, body in rows], SCHEMA
    )


def test_triage_first_match_wins(spark):
    # Bodies are made up for the test; they imitate the feed's error texts.
    df = responses(spark, [
        (1, 500, "Missing api key"),
        (2, 200, "Your api key is not valid. Missing user id"),
        (3, 200, "Your account does not give access"),
        (4, 200, "Missing user id"),
        (5, 200, "Missing api key"),
        (6, 200, None),
        (7, 200, "ss_id,date,generation_wh\n1,2024-01-01 00:00:00,3.5"),
        (8, 200, "missing api key"),
    ])
    got = {r["request_id"]: r["outcome"] for r in pv.triage_responses(df).collect()}
    assert got == {1: "http_error", 2: "invalid_key", 3: "no_access", 4: "missing_user_id",
                   5: "missing_api_key", 6: "ok", 7: "ok", 8: "ok"}


def test_csv_bodies_by_header_name(spark):
    # Made-up feed bodies covering reordered headers, CRLF, blanks and broken lines.
    df = responses(spark, [
        (1, 200, "ss_id,date,generation_wh\n10,2024-01-01 00:00:00,1.5\n11,2024-01-01 00:00:00,\n"),
        (2, 200, "date,generation_wh,ss_id,flag\r\n2024-01-01 00:05:00,2.0,12,1\r\n\r\n2024-01-01 00:05:00,,,0\r\n"),
        (3, 200, "ss_id,date,generation_wh\n"),
        (4, 200, "ss_id,date\n10,2024-01-01 00:00:00"),
        (5, 200, "ss_id,date,generation_wh\n10,2024-01-01 00:00:00,1.5,9"),
        (6, 200, "<html>oops</html>"),
    ])
    rows, rejects = pv.ingest_csv_responses(df)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        (1, 1, 10, "2024-01-01 00:00:00", 1.5),
        (1, 2, 11, "2024-01-01 00:00:00", None),
        (2, 1, 12, "2024-01-01 00:05:00", 2.0),
        (2, 2, None, "2024-01-01 00:05:00", None),
    ]
    reasons = {r["request_id"]: r["reason"] for r in rejects.collect()}
    assert reasons == {4: "missing_column", 5: "field_count", 6: "missing_column"}


def test_request_windows_rules(spark):
    ranges = spark.createDataFrame(
        [(5, dt.datetime(2024, 1, 1, 0, 1), dt.datetime(2024, 1, 1, 0, 11)),
         (15, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)),
         (5, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1)),
         (5, dt.datetime(2024, 1, 1), dt.datetime(2030, 1, 1)),
         (5, dt.datetime(2024, 1, 1, 0, 1), dt.datetime(2024, 1, 1, 0, 4))],
        "period_mins int, window_start timestamp, window_end timestamp",
    )
    ticks = pv.request_windows(ranges, now=dt.datetime(2024, 3, 1))
    got = sorted((r["start_at"], r["end_at"]) for r in ticks.collect())
    assert got == [(dt.datetime(2024, 1, 1, 0, 5), dt.datetime(2024, 1, 1, 0, 10)),
                   (dt.datetime(2024, 1, 1, 0, 10), dt.datetime(2024, 1, 1, 0, 15))]
