-- Windows with any row fetched before 2024-01-10 keep only those rows; other windows take the rest.
WITH p AS (
    SELECT ss_id, date, generation_wh, fetched_at,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
    FROM pv_readings WHERE period_mins = 5
),
r AS (
    SELECT date_trunc('month', t - INTERVAL 12 HOUR) + INTERVAL 12 HOUR AS w, *,
           CASE WHEN fetched_at < TIMESTAMPTZ '2024-01-10 00:00:00+00' THEN 'existing' ELSE 'incoming' END AS source
    FROM p WHERE t IS NOT NULL
),
stored AS (SELECT DISTINCT w FROM r WHERE source = 'existing')
SELECT timezone('UTC', w) AS window_start, ss_id, date, generation_wh, fetched_at, source
FROM r
WHERE source = 'existing' OR w NOT IN (SELECT w FROM stored)
