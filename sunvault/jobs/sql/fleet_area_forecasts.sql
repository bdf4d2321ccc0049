-- Global forecasts within 4 degrees of the solar systems' bounding box.
WITH points AS (
    WITH m AS (
        SELECT DISTINCT ON (message_id) *,
               CASE WHEN file_variable <> 'all' THEN file_variable
                    WHEN level_type = 'surface' THEN short_name || '_surface_' || step_type
                    WHEN level_type = 'heightAboveGround' THEN short_name || '_' || step_type ELSE short_name END AS variable,
               CASE WHEN level_type = 'isobaricInhPa' THEN level END AS pressure_hpa
        FROM decoded_fields
        WHERE len("values") = ny * nx AND level_type IN ('surface', 'heightAboveGround', 'isobaricInhPa')
          AND NOT (file_variable = 'all' AND level_type = 'surface' AND short_name = 'unknown' AND step_type = 'instant')
    ),
    e AS (
        SELECT model, time, step_hours, variable, pressure_hpa, nx, lat_first, lon_first, dlat, dlon,
               unnest("values") AS v, generate_subscripts("values", 1) - 1 AS k FROM m
    ),
    p AS (
        SELECT *, CAST(k // nx AS INTEGER) AS y, CAST(k % nx AS INTEGER) AS x, CASE WHEN NOT isnan(v) THEN v END AS value FROM e
    )
    SELECT model, timezone('UTC', timezone('UTC', time::TIMESTAMPTZ)) AS init_time, step_hours, variable, pressure_hpa, y, x,
           lat_first + y * dlat AS latitude, lon_first + x * dlon AS longitude, min(value) AS value
    FROM p GROUP BY model, time, step_hours, variable, pressure_hpa, y, x, latitude, longitude
    HAVING count(DISTINCT value) <= 1
),
area AS (
    SELECT min(latitude_rounded) FILTER (NOT isnan(latitude_rounded)) - 4 AS south, max(latitude_rounded) FILTER (NOT isnan(latitude_rounded)) + 4 AS north,
           min(longitude_rounded) FILTER (NOT isnan(longitude_rounded)) - 4 AS west, max(longitude_rounded) FILTER (NOT isnan(longitude_rounded)) + 4 AS east
    FROM pv_systems
),
placed AS (SELECT * REPLACE (CASE WHEN longitude >= 180 THEN longitude - 360 ELSE longitude END AS longitude) FROM points WHERE model = 'gfs')
SELECT init_time, step_hours, variable, pressure_hpa, y, x, latitude, longitude, value
FROM placed, area WHERE latitude BETWEEN south AND north AND longitude BETWEEN west AND east
