-- ICON fields packed into blocks of 100 cells; a tile with a conflicting cell is left out.
WITH m AS (
    SELECT model, init_time, step_hours, member, level_type, level, variable, step_type, cell,
           min(CASE WHEN isnan(value) THEN NULL ELSE value END) AS lo,
           max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS hi
    FROM nwp_cells WHERE model = 'icon_global' GROUP BY ALL
),
t AS (
    SELECT model, init_time, step_hours, member, level_type, level, variable, step_type, cell // 100 AS block,
           bool_or(coalesce(lo < hi, false)) AS bad,
           map_from_entries(list(struct_pack(k := cell % 100, v := lo))) AS vals
    FROM m GROUP BY ALL
)
SELECT model, init_time, step_hours, member, level_type, level, variable, step_type, block,
       list_transform(generate_series(0, 99), lambda i: vals[i]) AS "values"
FROM t WHERE NOT bad
