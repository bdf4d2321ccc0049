-- Field names that cannot clash across level types.
SELECT DISTINCT model, level_type, level, variable, step_type,
       CASE level_type WHEN 'surface' THEN variable || '_surface_' || step_type
                       WHEN 'heightAboveGround' THEN variable || '_' || step_type
                       ELSE variable END AS name
FROM nwp_cells
WHERE level_type IN ('surface', 'heightAboveGround', 'isobaricInhPa')
