-- The 2024-01-02 18:00 GFS run as every step x variable x cell, null where absent.
WITH run AS (SELECT * FROM nwp_cells WHERE model = 'gfs' AND init_time = TIMESTAMPTZ '2024-01-02 18:00:00+00'),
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
      FROM (SELECT DISTINCT init_time, level FROM run WHERE level_type = 'isobaricInhPa')),
grid AS (
    SELECT s.init_time, s.step_hours, v.variable, v.pressure_hpa, c.cell
    FROM (SELECT DISTINCT init_time, step_hours FROM named) s
    JOIN (SELECT DISTINCT init_time, variable, pressure_hpa FROM named) v USING (init_time)
    JOIN (SELECT DISTINCT init_time, cell FROM named) c USING (init_time)
)
SELECT g.init_time, g.step_hours, g.variable, g.pressure_hpa, g.cell, m.lo AS value
FROM grid g LEFT JOIN m ON m.init_time = g.init_time AND m.step_hours = g.step_hours AND m.variable = g.variable
     AND m.pressure_hpa IS NOT DISTINCT FROM g.pressure_hpa AND m.cell = g.cell
WHERE NOT coalesce(m.lo < m.hi, false)
