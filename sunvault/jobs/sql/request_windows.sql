-- Request ticks for the months November 2023 to February 2024 of each feed period, now 2024-03-02.
WITH months AS (
    SELECT s, s + INTERVAL 1 MONTH AS e
    FROM generate_series(TIMESTAMP '2023-11-01 12:00:00', TIMESTAMP '2024-02-01 12:00:00', INTERVAL 1 MONTH) g(s)
),
ranges AS (
    SELECT p.period_mins, m.s, m.e
    FROM (SELECT DISTINCT period_mins FROM api_responses) p, months m
    WHERE p.period_mins IN (5, 30) AND m.e > m.s
      AND m.s <= TIMESTAMP '2024-03-02 00:00:00' AND m.e <= TIMESTAMP '2024-03-02 00:00:00'
),
rounded AS (
    SELECT period_mins, s,
           epoch_us(s) + ((- epoch_us(s)) % (period_mins * 60000000) + period_mins * 60000000) % (period_mins * 60000000) AS a,
           epoch_us(e) + ((- epoch_us(e)) % (period_mins * 60000000) + period_mins * 60000000) % (period_mins * 60000000) AS b
    FROM ranges
)
SELECT period_mins, timezone('UTC', s) AS window_start,
       timezone('UTC', make_timestamp(tick)) AS start_at,
       timezone('UTC', make_timestamp(tick + period_mins * 60000000)) AS end_at
FROM rounded, generate_series(a, b - 1, period_mins * 60000000) g(tick)
WHERE b > a
