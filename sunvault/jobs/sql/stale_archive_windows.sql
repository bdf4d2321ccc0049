-- Monthly windows with readings fetched before 10 February 2024 that later rows add to or correct.
WITH p AS (
    SELECT period_mins, ss_id, CASE WHEN isnan(generation_wh) THEN NULL ELSE generation_wh END AS v,
           fetched_at::TIMESTAMPTZ < TIMESTAMPTZ '2024-02-10 00:00:00+00' AS stored,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
    FROM pv_readings
    WHERE period_mins IN (5, 30) AND ss_id IN (SELECT ss_id FROM pv_systems WHERE owner_name = 'Passiv')
),
r AS (
    SELECT period_mins, ss_id, t, bool_or(stored) AS has_stored, bool_or(NOT stored) AS has_new,
           list(DISTINCT coalesce(v::VARCHAR, 'none')) FILTER (stored) AS old_values,
           list(DISTINCT coalesce(v::VARCHAR, 'none')) FILTER (NOT stored) AS new_values
    FROM p WHERE t IS NOT NULL GROUP BY period_mins, ss_id, t
)
SELECT period_mins, timezone('UTC', date_trunc('month', t - INTERVAL 12 HOUR) + INTERVAL 12 HOUR) AS window_start,
       count(*) FILTER (has_new AND NOT has_stored) AS added,
       count(*) FILTER (has_new AND has_stored AND NOT list_has_all(old_values, new_values)) AS changed
FROM r GROUP BY 1, 2 HAVING bool_or(has_stored) AND (added > 0 OR changed > 0)
