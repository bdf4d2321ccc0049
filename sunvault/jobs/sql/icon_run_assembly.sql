-- The first ICON run: surface fields merged, pressure fields stacked into full blocks, cells located.
WITH run AS (
    SELECT * FROM nwp_cells
    WHERE model = 'icon_global' AND init_time = TIMESTAMPTZ '2024-01-01 00:00:00+00'
      AND NOT (level_type = 'surface' AND variable = 'unknown' AND step_type = 'instant')
),
sm AS (
    SELECT init_time, step_hours, variable, cell,
           min(CASE WHEN isnan(value) THEN NULL ELSE value END) AS lo,
           max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS hi
    FROM run WHERE level_type = 'surface' GROUP BY ALL
),
p AS (SELECT * FROM run WHERE level_type = 'isobaricInhPa'),
pm AS (
    SELECT init_time, variable, step_hours, level, cell,
           min(CASE WHEN isnan(value) THEN NULL ELSE value END) AS lo,
           max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS hi
    FROM p GROUP BY ALL
),
grid AS (
    SELECT s.init_time, s.variable, s.step_hours, l.level, c.cell
    FROM (SELECT DISTINCT init_time, variable, step_hours FROM p) s
    JOIN (SELECT DISTINCT init_time, variable, level FROM p) l USING (init_time, variable)
    JOIN (SELECT DISTINCT init_time, variable, cell FROM p) c USING (init_time, variable)
),
rows AS (
    SELECT init_time, step_hours, variable, CAST(NULL AS INTEGER) AS pressure_hpa, cell, lo AS value
    FROM sm WHERE NOT coalesce(lo < hi, false)
    UNION ALL
    SELECT g.init_time, g.step_hours, g.variable, g.level, g.cell, pm.lo
    FROM grid g LEFT JOIN pm USING (init_time, variable, step_hours, level, cell)
    WHERE NOT coalesce(pm.lo < pm.hi, false)
)
SELECT r.init_time, r.step_hours, r.variable, r.pressure_hpa, r.cell, g.latitude, g.longitude, r.value
FROM rows r JOIN grid_cells g ON g.cell = r.cell
