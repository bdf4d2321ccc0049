-- Each pressure variable of the first ICON run as a full step x level x cell block.
WITH p AS (
    SELECT * FROM nwp_cells
    WHERE model = 'icon_global' AND init_time = TIMESTAMPTZ '2024-01-01 00:00:00+00' AND level_type = 'isobaricInhPa'
),
m AS (
    SELECT variable, step_hours, level, cell,
           min(CASE WHEN isnan(value) THEN NULL ELSE value END) AS lo,
           max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS hi
    FROM p GROUP BY ALL
),
grid AS (
    SELECT s.variable, s.step_hours, l.level, c.cell
    FROM (SELECT DISTINCT variable, step_hours FROM p) s
    JOIN (SELECT DISTINCT variable, level FROM p) l USING (variable)
    JOIN (SELECT DISTINCT variable, cell FROM p) c USING (variable)
)
SELECT g.variable, g.step_hours, g.level, g.cell, m.lo AS value
FROM grid g LEFT JOIN m USING (variable, step_hours, level, cell)
WHERE NOT coalesce(m.lo < m.hi, false)
