-- Mean and population spread over members per ensemble field and cell; keys with a conflicting member left out.
WITH m AS (
    SELECT init_time, step_hours, level_type, level, variable, step_type, cell, member,
           min(CASE WHEN isnan(value) THEN NULL ELSE value END) AS lo,
           max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS hi
    FROM nwp_cells WHERE model = 'ecmwf_ens' GROUP BY ALL
)
SELECT init_time, step_hours, level_type, level, variable, step_type, cell,
       count(lo) AS members, avg(lo) AS mean, stddev_pop(lo) AS std
FROM m GROUP BY ALL
HAVING NOT coalesce(bool_or(lo < hi), false)
