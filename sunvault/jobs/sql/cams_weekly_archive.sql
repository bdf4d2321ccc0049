-- Per ordered air-quality week, after fetching: variables held and missing, bytes, completeness.
WITH weeks AS (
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
),
answers AS (
    SELECT target, content_length, unnest(replies[1:5]) AS r FROM provider_files
),
held AS (
    SELECT path AS target, size_bytes FROM landing_index WHERE size_bytes > 0
    UNION ALL
    SELECT DISTINCT target, content_length FROM answers
    WHERE r.status = 200 AND octet_length(r.body) = content_length
      AND target NOT IN (SELECT path FROM landing_index WHERE size_bytes > 0)
)
SELECT timezone('UTC', init_time) AS week_start, count(h.size_bytes) AS held,
       coalesce(list_sort(list(variable) FILTER (WHERE h.size_bytes IS NULL)), []) AS missing,
       CAST(coalesce(sum(h.size_bytes), 0) AS BIGINT) AS total_bytes,
       count(h.size_bytes) = 18 AS complete
FROM cams c LEFT JOIN held h USING (target)
GROUP BY init_time
