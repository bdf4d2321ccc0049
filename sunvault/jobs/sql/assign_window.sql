-- Accepted readings with their monthly (1st 12:00), Sunday-weekly and yearly (2 Jan 12:00) windows.
WITH p AS (
    SELECT ss_id, date,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
    FROM pv_readings
)
SELECT ss_id, date,
       timezone('UTC', t) AS datetime_GMT,
       timezone('UTC', date_trunc('month', t - INTERVAL 12 HOUR) + INTERVAL 12 HOUR) AS month_start,
       timezone('UTC', date_trunc('week', t + INTERVAL 1 DAY) - INTERVAL 1 DAY) AS week_start,
       timezone('UTC', date_trunc('year', t - INTERVAL 36 HOUR) + INTERVAL 36 HOUR) AS year_start
FROM p
WHERE t IS NOT NULL
