-- Owner rows of both feeds for the windows October 2023 to January 2024.
WITH p AS (
    SELECT period_mins, ss_id, date, generation_wh,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
    FROM pv_readings
    WHERE period_mins IN (5, 30)
      AND ss_id IN (SELECT ss_id FROM pv_systems WHERE owner_name = 'Passiv')
)
SELECT period_mins,
       timezone('UTC', date_trunc('month', t - INTERVAL 12 HOUR) + INTERVAL 12 HOUR) AS window_start,
       ss_id, date, generation_wh, timezone('UTC', t) AS datetime_GMT
FROM p
WHERE t >= TIMESTAMP '2023-10-01 12:00:00' AND t < TIMESTAMP '2024-02-01 12:00:00'
