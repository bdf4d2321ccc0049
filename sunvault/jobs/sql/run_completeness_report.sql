-- Per run: expected and present field-steps, distinct cells and conflicting keys.
WITH steps AS (
    SELECT 'gfs' AS model, unnest(generate_series(0, 81, 3)) AS step_hours
    UNION ALL SELECT 'icon_global', unnest(generate_series(0, 72, 3))
    UNION ALL SELECT 'ecmwf_ens', unnest(generate_series(0, 48, 6))
),
runs AS (SELECT DISTINCT model, init_time FROM nwp_cells),
fields AS (SELECT DISTINCT model, level_type, level, variable, step_type FROM nwp_cells),
expected AS (
    SELECT r.model, r.init_time, f.level_type, f.level, f.variable, f.step_type, CAST(s.step_hours AS INTEGER) AS step_hours
    FROM runs r JOIN fields f USING (model) JOIN steps s USING (model)
),
seen AS (SELECT DISTINCT model, init_time, level_type, level, variable, step_type, step_hours FROM nwp_cells),
cov AS (
    SELECT e.model, e.init_time, count(*) AS expected, count(s.step_hours) AS present
    FROM expected e LEFT JOIN seen s USING (model, init_time, level_type, level, variable, step_type, step_hours)
    GROUP BY ALL
),
k AS (
    SELECT model, init_time,
           min(CASE WHEN isnan(value) THEN NULL ELSE value END) < max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS bad
    FROM nwp_cells GROUP BY model, init_time, level_type, level, variable, step_type, step_hours, member, cell
),
conf AS (SELECT model, init_time, count(*) FILTER (WHERE bad) AS conflicts FROM k GROUP BY ALL),
cells AS (SELECT model, init_time, count(DISTINCT cell) AS cells FROM nwp_cells GROUP BY ALL)
SELECT c.model, c.init_time, coalesce(v.expected, 0) AS expected, coalesce(v.present, 0) AS present,
       coalesce(v.expected, 0) - coalesce(v.present, 0) AS missing,
       coalesce(v.expected, 0) - coalesce(v.present, 0) = 0 AS complete,
       c.cells, coalesce(f.conflicts, 0) AS conflicts
FROM cells c LEFT JOIN cov v USING (model, init_time) LEFT JOIN conf f USING (model, init_time)
