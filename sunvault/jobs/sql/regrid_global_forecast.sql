-- Every global ICON field at 46 x 90 regular points, each from its nearest cell.
WITH run AS (
    SELECT * FROM nwp_cells
    WHERE model = 'icon_global'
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
),
located AS (SELECT r.* FROM rows r JOIN grid_cells USING (cell)),
points AS (SELECT y * 90 + x AS i, 90.0 - 4 * y AS lat, 4.0 * x AS lon FROM range(46) a(y), range(90) b(x)),
d AS (
    SELECT i, cell, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(latitude - lat) / 2) ** 2 + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(longitude - lon) / 2) ** 2))) AS km
    FROM points, grid_cells
),
nearest AS (SELECT i, arg_min(cell, (round(km, 6), cell)) AS cell FROM d GROUP BY i),
fields AS (SELECT DISTINCT init_time, step_hours, variable, pressure_hpa FROM located)
SELECT f.init_time, f.step_hours, f.variable, f.pressure_hpa, list(CAST(l.value AS FLOAT) ORDER BY n.i) AS values
FROM fields f CROSS JOIN nearest n
LEFT JOIN located l ON l.cell = n.cell AND l.init_time = f.init_time AND l.step_hours = f.step_hours
    AND l.variable = f.variable AND l.pressure_hpa IS NOT DISTINCT FROM f.pressure_hpa
GROUP BY ALL
