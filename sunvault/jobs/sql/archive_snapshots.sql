-- Rows and energy of each monthly window after each month's fetches were added.
WITH p AS (
    SELECT date_trunc('month', timezone('UTC', fetched_at::TIMESTAMPTZ)) AS batch,
           CASE WHEN isnan(generation_wh) THEN NULL ELSE generation_wh END AS v,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
    FROM pv_readings
    WHERE period_mins = 5 AND ss_id IN (SELECT ss_id FROM pv_systems WHERE owner_name = 'Passiv')
),
r AS (SELECT batch, v, date_trunc('month', t - INTERVAL 12 HOUR) + INTERVAL 12 HOUR AS w FROM p WHERE t IS NOT NULL),
n AS (SELECT batch, CAST(row_number() OVER (ORDER BY batch) AS INTEGER) AS version FROM (SELECT DISTINCT batch FROM r))
SELECT n.version, timezone('UTC', r.w) AS window_start, count(*) AS row_count, coalesce(sum(r.v), 0) AS energy_wh, bool_or(r.batch = n.batch) AS changed
FROM n JOIN r ON r.batch <= n.batch GROUP BY n.version, r.w
