-- Owner 5-minute rows of the monthly windows starting in 2023, labelled with their window.
WITH p AS (
    SELECT ss_id, date, generation_wh,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
    FROM pv_readings
    WHERE period_mins = 5
      AND ss_id IN (SELECT ss_id FROM pv_systems WHERE owner_name = 'Passiv')
)
SELECT ss_id, date, generation_wh, timezone('UTC', t) AS datetime_GMT,
       timezone('UTC', date_trunc('month', t - INTERVAL 12 HOUR) + INTERVAL 12 HOUR) AS month_start
FROM p
WHERE t >= TIMESTAMP '2023-01-01 12:00:00' AND t < TIMESTAMP '2024-01-01 12:00:00'
