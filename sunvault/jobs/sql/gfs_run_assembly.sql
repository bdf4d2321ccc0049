-- The 2024-01-01 06:00 GFS run merged, named and positioned; conflicting keys left out.
WITH run AS (SELECT * FROM nwp_cells WHERE model = 'gfs' AND init_time = TIMESTAMPTZ '2024-01-01 06:00:00+00'),
named AS (
    SELECT init_time, step_hours,
           CASE level_type WHEN 'surface' THEN variable || '_surface_' || step_type
                           WHEN 'heightAboveGround' THEN variable || '_' || step_type
                           ELSE variable END AS variable,
           CASE WHEN level_type = 'isobaricInhPa' THEN level END AS pressure_hpa,
           cell, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
    FROM run
    WHERE level_type IN ('surface', 'heightAboveGround', 'isobaricInhPa')
      AND NOT (level_type = 'surface' AND variable = 'unknown' AND step_type = 'instant')
),
m AS (SELECT init_time, step_hours, variable, pressure_hpa, cell, min(v) AS lo, max(v) AS hi FROM named GROUP BY ALL),
s AS (SELECT init_time, step_hours, CAST(dense_rank() OVER (PARTITION BY init_time ORDER BY step_hours) - 1 AS INTEGER) AS step_index
      FROM (SELECT DISTINCT init_time, step_hours FROM run)),
l AS (SELECT init_time, level AS pressure_hpa,
             CAST(dense_rank() OVER (PARTITION BY init_time ORDER BY level) - 1 AS INTEGER) AS level_index
      FROM (SELECT DISTINCT init_time, level FROM run WHERE level_type = 'isobaricInhPa'))
SELECT m.init_time, m.step_hours, s.step_index, m.variable, m.pressure_hpa, l.level_index, m.cell, m.lo AS value
FROM m JOIN s USING (init_time, step_hours) LEFT JOIN l USING (init_time, pressure_hpa)
WHERE NOT coalesce(m.lo < m.hi, false)
