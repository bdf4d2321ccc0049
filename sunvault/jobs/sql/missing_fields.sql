-- Per run, fields of the model missing at one or more expected steps.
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
miss AS (SELECT * FROM expected EXCEPT SELECT * FROM seen),
n AS (SELECT model, count(*) AS n_steps FROM steps GROUP BY model)
SELECT model, init_time, level_type, level, variable, step_type,
       list_sort(list(step_hours)) AS missing_steps,
       count(*) = any_value(n.n_steps) AS all_missing
FROM miss JOIN n USING (model)
GROUP BY model, init_time, level_type, level, variable, step_type
