-- Every image cropped to the smallest pixel rectangle covering the UK box.
WITH i AS (SELECT DISTINCT ON (product_id, channel) * FROM sat_images),
v AS (SELECT * FROM i WHERE len(pixels) = ny * nx),
x AS (
    SELECT product_id, satellite, channel, nx, x_first, y_first, dx, dy,
           unnest(pixels) AS val, unnest(generate_series(0, len(pixels) - 1)) AS k
    FROM v
)
, px AS (SELECT product_id, satellite, channel, CAST(k // nx AS INTEGER) AS y, CAST(k % nx AS INTEGER) AS x,
       x_first + CAST(k % nx AS INTEGER) * dx AS x_geostationary,
       y_first + CAST(k // nx AS INTEGER) * dy AS y_geostationary,
       CASE WHEN isnan(val) THEN NULL ELSE CAST(val AS DOUBLE) END AS value
FROM x),
ll0 AS (
    SELECT *, x_geostationary / 35785831.0 AS sx, y_geostationary / 35785831.0 AS sy,
           CASE satellite WHEN 'rss' THEN 9.5 WHEN 'odegree' THEN 0.0 WHEN 'iodc' THEN 45.5 END AS sub
    FROM px
),
ll1 AS (
    SELECT *, cos(sx) * cos(sy) AS cxcy, sin(sx) * cos(sy) AS sxcy,
           cos(sy) * cos(sy) + (6378169.0 * 6378169.0) / (6356583.8 * 6356583.8) * sin(sy) * sin(sy) AS c
    FROM ll0
),
ll2 AS (
    SELECT *, (42164000.0 * cxcy) * (42164000.0 * cxcy) - c * (42164000.0 * 42164000.0 - 6378169.0 * 6378169.0) AS d FROM ll1
),
ll3 AS (SELECT *, CASE WHEN d >= 0 THEN (42164000.0 * cxcy - sqrt(d)) / c END AS sn FROM ll2),
ll4 AS (SELECT *, 42164000.0 - sn * cxcy AS s1, sn * sxcy AS s2, sn * sin(sy) AS s3 FROM ll3),
ll AS (
    SELECT *, CASE WHEN d >= 0 THEN sub + degrees(atan(s2 / s1)) END AS longitude,
           CASE WHEN d >= 0 THEN degrees(atan((6378169.0 * 6378169.0) / (6356583.8 * 6356583.8) * s3 / sqrt(s1 * s1 + s2 * s2))) END AS latitude
    FROM ll4
),
b AS (
    SELECT product_id, channel, min(y) AS y0, max(y) AS y1, min(x) AS x0, max(x) AS x1
    FROM ll WHERE longitude BETWEEN -16 AND 10 AND latitude BETWEEN 45 AND 62
    GROUP BY product_id, channel
)
SELECT px.product_id, px.channel, px.y, px.x, px.x_geostationary, px.y_geostationary, px.value
FROM px JOIN b USING (product_id, channel)
WHERE px.y BETWEEN b.y0 AND b.y1 AND px.x BETWEEN b.x0 AND b.x1
