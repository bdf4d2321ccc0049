-- One row per pixel of each valid image; NaN and null become null.
WITH i AS (SELECT DISTINCT ON (product_id, channel) * FROM sat_images),
v AS (SELECT * FROM i WHERE len(pixels) = ny * nx),
x AS (
    SELECT product_id, channel, nx, x_first, y_first, dx, dy,
           unnest(pixels) AS val, unnest(generate_series(0, len(pixels) - 1)) AS k
    FROM v
)
SELECT product_id, channel, CAST(k // nx AS INTEGER) AS y, CAST(k % nx AS INTEGER) AS x,
       x_first + CAST(k % nx AS INTEGER) * dx AS x_geostationary,
       y_first + CAST(k // nx AS INTEGER) * dy AS y_geostationary,
       CASE WHEN isnan(val) THEN NULL ELSE CAST(val AS DOUBLE) END AS value
FROM x
