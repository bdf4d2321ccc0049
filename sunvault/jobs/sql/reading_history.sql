-- Spans of time during which the archive knew one value of each owner reading.
WITH p AS (
    SELECT period_mins, ss_id, fetched_at::TIMESTAMPTZ AS f, CASE WHEN isnan(generation_wh) THEN NULL ELSE generation_wh END AS v,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
    FROM pv_readings
    WHERE period_mins IN (5, 30) AND ss_id IN (SELECT ss_id FROM pv_systems WHERE owner_name = 'Passiv')
),
o AS (SELECT period_mins, ss_id, t, f, max(v) AS v FROM p WHERE t IS NOT NULL GROUP BY ALL),
c AS (
    SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS begins
    FROM o WINDOW w AS (PARTITION BY period_mins, ss_id, t ORDER BY f)
)
SELECT period_mins, timezone('UTC', date_trunc('month', t - INTERVAL 12 HOUR) + INTERVAL 12 HOUR) AS window_start, ss_id,
       timezone('UTC', t) AS datetime_GMT, v AS generation_wh, f AS known_from,
       lead(f) OVER (PARTITION BY period_mins, ss_id, t ORDER BY f) AS known_until
FROM c WHERE begins
