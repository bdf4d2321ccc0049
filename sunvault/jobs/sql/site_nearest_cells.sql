-- The nearest of all cells for every site.
WITH s AS (
    SELECT DISTINCT ss_id, latitude_rounded, longitude_rounded FROM pv_systems
    WHERE NOT coalesce(isnan(latitude_rounded), true) AND NOT coalesce(isnan(longitude_rounded), true)
),
d AS (
    SELECT s.*, g.cell, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(latitude - latitude_rounded) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(latitude_rounded)) * sin(radians(longitude - longitude_rounded) / 2) ** 2))) AS km
    FROM s, grid_cells g
)
SELECT ss_id, latitude_rounded, longitude_rounded, arg_min(cell, (round(km, 6), cell)) AS cell, min(km) AS distance_km
FROM d GROUP BY ALL
