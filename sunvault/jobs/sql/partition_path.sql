-- Archive path of every monthly, yearly and weekly window holding accepted readings.
WITH p AS (
    SELECT period_mins,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
    FROM pv_readings
),
w AS (
    SELECT DISTINCT 'passiv_' || period_mins || 'min_monthly' AS dataset,
           date_trunc('month', t - INTERVAL 12 HOUR) + INTERVAL 12 HOUR AS s,
           date_trunc('month', t - INTERVAL 12 HOUR) + INTERVAL 12 HOUR + INTERVAL 1 MONTH AS e,
           '_' || period_mins || 'min.parquet' AS suffix
    FROM p WHERE t IS NOT NULL
    UNION
    SELECT DISTINCT 'passiv_' || period_mins || 'min_yearly',
           date_trunc('year', t - INTERVAL 36 HOUR) + INTERVAL 36 HOUR,
           date_trunc('year', t - INTERVAL 36 HOUR) + INTERVAL 36 HOUR + INTERVAL 1 YEAR,
           '_' || period_mins || 'min.parquet'
    FROM p WHERE t IS NOT NULL
    UNION
    SELECT DISTINCT 'pv_weekly',
           date_trunc('week', t + INTERVAL 1 DAY) - INTERVAL 1 DAY,
           date_trunc('week', t + INTERVAL 1 DAY) + INTERVAL 6 DAY,
           '_pv_weekly.pq'
    FROM p WHERE t IS NOT NULL
)
SELECT dataset, timezone('UTC', s) AS window_start, timezone('UTC', e) AS window_end,
       CASE WHEN date_diff('day', s, e) > 27 AND date_diff('day', s, e) < 33
                THEN strftime(s, '%Y/%m/%Y%m') || suffix
            WHEN date_diff('day', s, e) IN (365, 366)
                THEN strftime(s, '%Y/%Y') || suffix
            ELSE strftime(s, '%Y/%m/%d/') || strftime(s, '%Y%m%dT%H%M%S') || '_' || strftime(e, '%Y%m%dT%H%M%S') || suffix
       END AS path
FROM w
