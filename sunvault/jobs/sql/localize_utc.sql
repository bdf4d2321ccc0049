-- Naive dates read as UTC wall-clock time; anything else is not accepted.
WITH p AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
    FROM pv_readings
)
SELECT ss_id, date, generation_wh, period_mins, fetched_at,
       timezone('UTC', t) AS datetime_GMT,
       t IS NOT NULL AS accepted
FROM p
