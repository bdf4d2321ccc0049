-- 2 m and 10 m fields of the 2024-01-01 00:00 GFS run, one row per step and cell; conflicting keys left out.
WITH c AS (
    SELECT step_hours, cell, variable, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
    FROM nwp_cells
    WHERE model = 'gfs' AND init_time = TIMESTAMPTZ '2024-01-01 00:00:00+00' AND level_type = 'heightAboveGround'
      AND variable IN ('t2m', 'd2m', 'r2', 'u10', 'v10')
),
m AS (SELECT step_hours, cell, variable, min(v) AS lo, max(v) AS hi FROM c GROUP BY ALL)
SELECT step_hours, cell,
       max(lo) FILTER (WHERE variable = 't2m') AS t2m,
       max(lo) FILTER (WHERE variable = 'd2m') AS d2m,
       max(lo) FILTER (WHERE variable = 'r2') AS r2,
       max(lo) FILTER (WHERE variable = 'u10') AS u10,
       max(lo) FILTER (WHERE variable = 'v10') AS v10
FROM m GROUP BY step_hours, cell
HAVING NOT coalesce(bool_or(lo < hi), false)
