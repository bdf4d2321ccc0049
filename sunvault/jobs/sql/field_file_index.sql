-- What each planned forecast file holds, by its name.
WITH n AS (
    SELECT target, regexp_replace(regexp_extract(target, '[^/]*$'), '[.]bz2$', '') AS name FROM provider_files
),
p AS (
    SELECT target, name, regexp_extract(name, '^(icon-eu_europe_regular-lat-lon|icon_global_icosahedral)_', 1) AS g,
           regexp_extract(name, '_(single-level|pressure-level|time-invariant)_[0-9]{10}', 1) AS k
    FROM n
    WHERE regexp_full_match(name, 'gfs[.]0p25[.][0-9]{10}[.]f[0-9]{3}[.]grib2')
       OR regexp_full_match(name, '(icon-eu_europe_regular-lat-lon|icon_global_icosahedral)_(single-level_[0-9]{10}_[0-9]{3}|pressure-level_[0-9]{10}_[0-9]{3}_[0-9]{1,4}|time-invariant_[0-9]{10})_[A-Za-z0-9_.]+[.]grib2')
),
t AS (
    SELECT target, g, k,
           try_strptime(regexp_extract(name, '[._]([0-9]{10})[._]', 1) || '00', '%Y%m%d%H%M') AS run,
           nullif(CASE WHEN g = '' THEN regexp_extract(name, '[.]f([0-9]{3})[.]', 1)
                       WHEN k <> 'time-invariant' THEN regexp_extract(name, '_[0-9]{10}_([0-9]{3})_', 1) END, '') AS step,
           CASE k WHEN 'single-level' THEN regexp_extract(name, '_[0-9]{10}_[0-9]{3}_(.+)[.]grib2$', 1)
                  WHEN 'pressure-level' THEN regexp_extract(name, '_[0-9]{10}_[0-9]{3}_[0-9]{1,4}_(.+)[.]grib2$', 1)
                  WHEN 'time-invariant' THEN regexp_extract(name, '_[0-9]{10}_(.+)[.]grib2$', 1) END AS v,
           CASE k WHEN 'pressure-level' THEN regexp_extract(name, '_[0-9]{10}_[0-9]{3}_([0-9]{1,4})_', 1) END AS p
    FROM p
)
SELECT target, coalesce(nullif(g, ''), 'gfs') AS grid, coalesce(nullif(k, ''), 'all') AS kind, timezone('UTC', run) AS init_time,
       CAST(step AS INTEGER) AS step_hours, lower(v) AS variable, CAST(p AS INTEGER) AS pressure_hpa
FROM t WHERE run IS NOT NULL
