-- Known readings with the newest forecast for their site that was available by then.
WITH forecasts AS (
    WITH m AS (
        SELECT DISTINCT ON (message_id) time, step_hours, file_variable AS variable, nx, lat_first, lon_first, dlat, dlon, "values"
        FROM decoded_fields
        WHERE model = 'icon_eu' AND len("values") = ny * nx AND level_type IN ('surface', 'heightAboveGround')
    ),
    e AS (SELECT *, unnest("values") AS v, generate_subscripts("values", 1) - 1 AS k FROM m),
    p AS (
        SELECT time, step_hours, variable, k // nx AS y, k % nx AS x, lat_first + (k // nx) * dlat AS latitude, lon_first + (k % nx) * dlon AS longitude,
               CASE WHEN NOT isnan(v) THEN v END AS v
        FROM e
    ),
    points AS (
        SELECT time, step_hours, variable, y, x, latitude, longitude, CASE WHEN count(DISTINCT v) = 1 THEN min(v) END AS value FROM p
        GROUP BY time, step_hours, variable, y, x, latitude, longitude
    ),
    sites AS (
        SELECT DISTINCT ss_id, latitude_rounded, longitude_rounded FROM pv_systems WHERE NOT isnan(latitude_rounded) AND NOT isnan(longitude_rounded)
    ),
    near AS (
        SELECT *, abs(latitude - latitude_rounded) AS off_y, abs(longitude - longitude_rounded) AS off_x FROM sites JOIN points
        ON latitude BETWEEN latitude_rounded - 0.51 AND latitude_rounded + 0.51 AND longitude BETWEEN longitude_rounded - 0.51 AND longitude_rounded + 0.51
    )
    SELECT ss_id, latitude_rounded, longitude_rounded, timezone('UTC', timezone('UTC', time::TIMESTAMPTZ)) AS init_time, step_hours,
           timezone('UTC', timezone('UTC', time::TIMESTAMPTZ)) + to_hours(step_hours) AS valid_time, variable, latitude, longitude, value
    FROM near WHERE off_y <= 0.5 AND off_x <= 0.5
    QUALIFY row_number() OVER (
        PARTITION BY ss_id, latitude_rounded, longitude_rounded, time, step_hours, variable ORDER BY off_y, off_x, latitude, longitude, y, x) = 1
),
readings AS (
    WITH p AS (
        SELECT period_mins, ss_id, fetched_at::TIMESTAMPTZ AS f, CASE WHEN isnan(generation_wh) THEN NULL ELSE generation_wh END AS v,
               CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                    THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
        FROM pv_readings
        WHERE period_mins IN (5, 30) AND ss_id IN (SELECT ss_id FROM pv_systems WHERE owner_name = 'Passiv')
    ),
    o AS (SELECT period_mins, ss_id, t, f, max(v) AS v FROM p WHERE t IS NOT NULL GROUP BY ALL),
    c AS (
        SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS begins
        FROM o WINDOW w AS (PARTITION BY period_mins, ss_id, t ORDER BY f)
    )
    SELECT period_mins, timezone('UTC', date_trunc('month', t - INTERVAL 12 HOUR) + INTERVAL 12 HOUR) AS window_start, ss_id,
           timezone('UTC', t) AS datetime_GMT, v AS generation_wh, f AS known_from,
           lead(f) OVER (PARTITION BY period_mins, ss_id, t ORDER BY f) AS known_until
    FROM c WHERE begins
),
weather AS (
    SELECT ss_id, latitude_rounded, longitude_rounded, init_time, valid_time,
           map_from_entries(coalesce(list((variable, value)) FILTER (value IS NOT NULL), [])) AS weather
    FROM forecasts GROUP BY ss_id, latitude_rounded, longitude_rounded, init_time, valid_time
)
SELECT period_mins, ss_id, latitude_rounded, longitude_rounded, datetime_GMT, generation_wh, init_time, valid_time, weather
FROM readings JOIN weather USING (ss_id)
WHERE known_until IS NULL AND generation_wh IS NOT NULL AND init_time + INTERVAL 3 HOUR <= datetime_GMT
  AND valid_time <= datetime_GMT AND valid_time > datetime_GMT - INTERVAL 3 HOUR
QUALIFY row_number() OVER (
    PARTITION BY period_mins, ss_id, latitude_rounded, longitude_rounded, datetime_GMT ORDER BY init_time DESC, valid_time DESC) = 1
