-- ICON rows whose cell has coordinates, with them.
SELECT c.init_time, c.step_hours, c.level_type, c.level, c.variable, c.step_type, c.cell, c.value,
       g.latitude, g.longitude
FROM nwp_cells c JOIN grid_cells g ON g.cell = c.cell
WHERE c.model = 'icon_global'
