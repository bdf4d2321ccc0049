-- Landed ICON-EU single-level files of t_2m, clct, aswdir_s and aswdifd_s for steps 0 to 48.
WITH f AS (
    SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM landed_files
),
p AS (
    SELECT path,
           regexp_extract(name, '^icon-eu_europe_regular-lat-lon_single-level_(\d{10})_(\d{3})_([A-Za-z0-9_]+)\.grib2$', 1) AS r,
           regexp_extract(name, '^icon-eu_europe_regular-lat-lon_single-level_(\d{10})_(\d{3})_([A-Za-z0-9_]+)\.grib2$', 2) AS s,
           lower(regexp_extract(name, '^icon-eu_europe_regular-lat-lon_single-level_(\d{10})_(\d{3})_([A-Za-z0-9_]+)\.grib2$', 3)) AS variable
    FROM f
)
SELECT path, timezone('UTC', strptime(r, '%Y%m%d%H')) AS init_time, CAST(s AS INTEGER) AS step_hours, variable
FROM p
WHERE r <> '' AND variable IN ('t_2m', 'clct', 'aswdir_s', 'aswdifd_s') AND CAST(s AS INTEGER) BETWEEN 0 AND 48
