-- What the usable responses of a period leave uncovered between November 2023 and March 2024.
WITH r AS (
    SELECT period_mins, start_at, end_at, body, status,
           list_filter(list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, '\r$', '')), lambda l: l <> '') AS lines
    FROM api_responses WHERE period_mins IN (5, 30)
),
u AS (
    SELECT period_mins,
           CASE WHEN regexp_full_match(start_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(start_at, '%Y-%m-%dT%H:%M:%S') END AS s,
           CASE WHEN regexp_full_match(end_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(end_at, '%Y-%m-%dT%H:%M:%S') END AS e
    FROM r
    WHERE status = 200 AND NOT coalesce(regexp_matches(body, 'Your api key is not valid|Your account does not give access|Missing user id|Missing api key'), false)
      AND len(lines) >= 1 AND list_has_all(string_split(lines[1], ','), ['ss_id', 'date', 'generation_wh'])
      AND len(list_filter(lines, lambda l: len(string_split(l, ',')) <> len(string_split(lines[1], ',')))) = 0
),
span AS (SELECT TIMESTAMP '2023-11-01 12:00:00' AS lo, TIMESTAMP '2024-03-01 12:00:00' AS hi),
c AS (
    SELECT period_mins, greatest(s, lo) AS s, least(e, hi) AS e FROM u, span WHERE s < e AND greatest(s, lo) < least(e, hi)
    UNION ALL SELECT p, lo, lo FROM span, (VALUES (5), (30)) AS t(p)
),
g AS (
    SELECT period_mins, max(e) OVER w AS a, coalesce(lead(s) OVER w, (SELECT hi FROM span)) AS b
    FROM c WINDOW w AS (PARTITION BY period_mins ORDER BY s, e)
)
SELECT period_mins, timezone('UTC', a) AS start_at, timezone('UTC', b) AS end_at FROM g WHERE a < b
