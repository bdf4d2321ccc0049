-- Per forecast run: files landed and missing, bytes and state.
WITH runs AS (
    SELECT DISTINCT dataset AS model, init_time
    FROM (
        SELECT dataset, timezone('UTC', start_at::TIMESTAMPTZ) AS s, timezone('UTC', end_at::TIMESTAMPTZ) AS e,
               unnest(generate_series(date_trunc('day', s), e, INTERVAL 6 HOUR)) AS init_time
        FROM backfill_orders WHERE dataset IN ('gfs', 'icon')
    ) WHERE init_time >= s AND init_time < e
),
gfs AS (
    SELECT 'gfs' AS dataset, init_time,
           'gfs/' || strftime(init_time, '%Y/%Y%m%d/gfs.0p25.%Y%m%d%H') || '.f' || lpad(CAST(s AS VARCHAR), 3, '0') || '.grib2' AS target
    FROM runs, (SELECT unnest(generate_series(0, 81, 3)) AS s) WHERE model = 'gfs'
),
fields AS (
    SELECT unnest(['alb_rad', 'alhfl_s', 'ashfl_s', 'asob_s', 'asob_t', 'aswdifd_s', 'aswdifu_s', 'aswdir_s', 'athb_s', 'athb_t', 'aumfl_s', 'avmfl_s', 'cape_con', 'cape_ml', 'clch', 'clcl', 'clcm', 'clct', 'clct_mod', 'cldepth', 'h_snow', 'hbas_con', 'htop_con', 'htop_dc', 'hzerocl', 'pmsl', 'ps', 'qv_2m', 'qv_s', 'rain_con', 'rain_gsp', 'relhum_2m', 'rho_snow', 'runoff_g', 'runoff_s', 'snow_con', 'snow_gsp', 'snowlmt', 'synmsg_bt_cl_ir10.8', 't_2m', 't_g', 't_snow', 'tch', 'tcm', 'td_2m', 'tmax_2m', 'tmin_2m', 'tot_prec', 'tqc', 'tqi', 'u_10m', 'v_10m', 'vmax_10m', 'w_snow', 'ww', 'z0']) AS var, CAST(NULL AS INTEGER) AS lev
    UNION ALL
    SELECT v, l FROM (SELECT unnest(['clc', 'fi', 'omega', 'relhum', 't', 'u', 'v']) AS v), (SELECT unnest([1000, 950, 925, 900, 875, 850, 825, 800, 775, 700, 600, 500, 400, 300, 250, 200, 150, 100, 70, 50]) AS l)
),
icon AS (
    SELECT 'icon' AS dataset, init_time,
           'icon/eu/' || strftime(init_time, '%Y%m%d%H') || '/' || var || '/icon-eu_europe_regular-lat-lon_'
           || CASE WHEN lev IS NULL THEN 'single-level_' || strftime(init_time, '%Y%m%d%H') || '_' || lpad(CAST(s AS VARCHAR), 3, '0') || '_' || upper(var)
                   ELSE 'pressure-level_' || strftime(init_time, '%Y%m%d%H') || '_' || lpad(CAST(s AS VARCHAR), 3, '0') || '_' || lev || '_' || upper(var) END
           || '.grib2.bz2' AS target
    FROM runs, fields, (SELECT unnest(generate_series(0, 78)) AS s) WHERE model = 'icon'
),
have AS (SELECT DISTINCT path FROM landing_index WHERE size_bytes > 0),
targets AS (SELECT dataset, init_time, target FROM gfs UNION ALL SELECT dataset, init_time, target FROM icon),
st AS (SELECT t.dataset, t.init_time, CASE WHEN regexp_replace(t.target, '\.bz2$', '') IN (SELECT path FROM have) THEN 'present'
            WHEN t.target IN (SELECT path FROM have) THEN 'compressed_only'
            ELSE 'to_fetch' END AS status FROM targets t),
counts AS (
    SELECT dataset, init_time, count(*) FILTER (WHERE status <> 'to_fetch') AS files_landed,
           count(*) FILTER (WHERE status = 'to_fetch') AS files_missing
    FROM st GROUP BY ALL
),
names AS (
    SELECT DISTINCT dataset, init_time, path FROM (
        SELECT dataset, init_time, target AS path FROM targets
        UNION ALL
        SELECT dataset, init_time, regexp_replace(target, '\.bz2$', '') FROM targets WHERE suffix(target, '.bz2')
    )
),
bytes AS (SELECT n.dataset, n.init_time, sum(f.size_bytes) AS total_bytes FROM names n JOIN landing_index f USING (path) GROUP BY ALL)
SELECT c.dataset AS model, timezone('UTC', c.init_time) AS init_time, c.files_landed, c.files_missing,
       CAST(coalesce(b.total_bytes, 0) AS BIGINT) AS total_bytes,
       CASE WHEN c.files_landed = 0 THEN 'not yet available' WHEN c.files_missing = 0 THEN 'complete' ELSE 'partial' END AS state
FROM counts c LEFT JOIN bytes b USING (dataset, init_time)
