-- Errors of the GFS forecasts per variable, pressure and lead time; conflicting values don't count.
WITH named AS (
    SELECT init_time, step_hours,
           CASE level_type WHEN 'surface' THEN variable || '_surface_' || step_type
                           WHEN 'heightAboveGround' THEN variable || '_' || step_type
                           ELSE variable END AS variable,
           CASE WHEN level_type = 'isobaricInhPa' THEN level END AS pressure_hpa,
           cell, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
    FROM nwp_cells
    WHERE model = 'gfs' AND level_type IN ('surface', 'heightAboveGround', 'isobaricInhPa')
      AND NOT (level_type = 'surface' AND variable = 'unknown' AND step_type = 'instant')
),
m AS (
    SELECT init_time, step_hours, variable, pressure_hpa, cell, CAST(min(v) AS DOUBLE) AS v
    FROM named GROUP BY ALL HAVING count(DISTINCT v) = 1
),
e AS (
    SELECT f.variable, f.pressure_hpa, f.step_hours, f.v - t.v AS error
    FROM m f JOIN m t ON t.step_hours = 0 AND t.init_time = f.init_time + to_hours(f.step_hours) AND t.variable = f.variable
         AND t.pressure_hpa IS NOT DISTINCT FROM f.pressure_hpa AND t.cell = f.cell
    WHERE f.step_hours > 0
)
SELECT variable, pressure_hpa, step_hours, count(*) AS pairs, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM e GROUP BY ALL
