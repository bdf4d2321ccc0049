-- One report row per monthly 5-minute owner window holding rows.
WITH p AS (
    SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
    FROM pv_readings
    WHERE period_mins = 5
      AND ss_id IN (SELECT ss_id FROM pv_systems WHERE owner_name = 'Passiv')
),
w AS (
    SELECT date_trunc('month', t - INTERVAL 12 HOUR) + INTERVAL 12 HOUR AS s FROM p WHERE t IS NOT NULL
)
SELECT timezone('UTC', s) AS window_start, strftime(s, '%Y/%m/%Y%m') || '_5min.parquet' AS path,
       count(*) AS row_count
FROM w GROUP BY s
