-- Monthly windows from 2023-06-01 12:00 that ended by 2024-03-20, minus the latest one, holding no data.
WITH cal AS (
    SELECT s, s + INTERVAL 1 MONTH AS e
    FROM generate_series(TIMESTAMP '2023-06-01 12:00:00', TIMESTAMP '2024-03-20 00:00:00', INTERVAL 1 MONTH) g(s)
    WHERE s + INTERVAL 1 MONTH <= TIMESTAMP '2024-03-20 00:00:00'
),
expected AS (
    SELECT d.dataset, d.period, c.s, c.e
    FROM cal c, (VALUES ('passiv_5min_monthly', 5), ('passiv_30min_monthly', 30)) d(dataset, period)
    WHERE c.s < (SELECT max(s) FROM cal)
),
held AS (
    SELECT DISTINCT period_mins,
           date_trunc('month', t - INTERVAL 12 HOUR) + INTERVAL 12 HOUR AS s
    FROM (
        SELECT period_mins,
               CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                    THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
        FROM pv_readings
    ) WHERE t IS NOT NULL
)
SELECT dataset, timezone('UTC', s) AS window_start, timezone('UTC', e) AS window_end
FROM expected x
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.period_mins = x.period AND h.s = x.s)
