-- Pressure fields of the first GFS run with step and level positions; conflicting keys left out.
WITH run AS (SELECT * FROM nwp_cells WHERE model = 'gfs' AND init_time = TIMESTAMPTZ '2024-01-01 00:00:00+00'),
m AS (
    SELECT step_hours, variable, level, cell,
           min(CASE WHEN isnan(value) THEN NULL ELSE value END) AS lo,
           max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS hi
    FROM run WHERE level_type = 'isobaricInhPa' GROUP BY ALL
),
s AS (SELECT step_hours, CAST(dense_rank() OVER (ORDER BY step_hours) - 1 AS INTEGER) AS step_index
      FROM (SELECT DISTINCT step_hours FROM run)),
l AS (SELECT level, CAST(dense_rank() OVER (ORDER BY level) - 1 AS INTEGER) AS level_index
      FROM (SELECT DISTINCT level FROM run WHERE level_type = 'isobaricInhPa'))
SELECT m.step_hours, s.step_index, m.level, l.level_index, m.variable, m.cell, m.lo AS value
FROM m JOIN s USING (step_hours) JOIN l USING (level)
WHERE NOT coalesce(m.lo < m.hi, false)
