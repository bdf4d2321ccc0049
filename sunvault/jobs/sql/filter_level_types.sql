-- Rows on surface, above-ground and pressure levels, without the unknown surface instant field.
SELECT model, init_time, step_hours, member, level_type, level, variable, step_type, cell, value
FROM nwp_cells
WHERE level_type IN ('surface', 'heightAboveGround', 'isobaricInhPa')
  AND NOT (level_type = 'surface' AND variable = 'unknown' AND step_type = 'instant')
