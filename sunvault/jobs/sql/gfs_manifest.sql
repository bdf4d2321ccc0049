-- GFS step files per run the landing area has started to receive.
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
weeks AS (
    SELECT DISTINCT week_start
    FROM (
        SELECT timezone('UTC', start_at::TIMESTAMPTZ) AS s, timezone('UTC', end_at::TIMESTAMPTZ) AS e,
               unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) AS week_start
        FROM backfill_orders WHERE dataset = 'cams'
    ) WHERE week_start >= s AND week_start < e AND dayofweek(week_start) = 0
),
cams AS (
    SELECT 'cams' AS dataset, week_start AS init_time, variable,
           'cams/' || strftime(week_start, '%Y%m%d') || '-' || strftime(week_start + INTERVAL 7 DAY, '%Y%m%d') || '_' || variable || '.nc.zip' AS target
    FROM weeks, (SELECT unnest(['alder_pollen', 'ammonia', 'birch_pollen', 'carbon_monoxide', 'dust', 'grass_pollen', 'nitrogen_dioxide', 'nitrogen_monoxide', 'non_methane_vocs', 'olive_pollen', 'ozone', 'particulate_matter_10um', 'particulate_matter_2.5um', 'peroxyacyl_nitrates', 'pm10_wildfires', 'ragweed_pollen', 'secondary_inorganic_aerosol', 'sulphur_dioxide']) AS variable)
)
SELECT dataset, timezone('UTC', init_time) AS init_time,
       'https://data.rda.ucar.edu/ds084.1/' || substr(target, 5) AS url, target
FROM gfs
