-- ICON-EU surface fields at the grid point nearest to each solar system, by latitude first; conflicting values are null.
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
