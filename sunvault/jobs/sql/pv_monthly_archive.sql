-- January 2024 of the main owner's 5-minute readings, window [2024-01-01 12:00, 2024-02-01 12:00).
WITH p AS (
    SELECT ss_id, date, generation_wh,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
    FROM pv_readings
    WHERE period_mins = 5
      AND ss_id IN (SELECT ss_id FROM pv_systems WHERE owner_name = 'Passiv')
)
SELECT ss_id, date, generation_wh, timezone('UTC', t) AS datetime_GMT
FROM p
WHERE t >= TIMESTAMP '2024-01-01 12:00:00' AND t < TIMESTAMP '2024-02-01 12:00:00'
