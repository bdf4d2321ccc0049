-- The non-HRV band set in declared order for every pixel position of each product's non-HRV images.
WITH i AS (SELECT DISTINCT ON (product_id, channel) * FROM sat_images),
v AS (SELECT * FROM i WHERE len(pixels) = ny * nx),
x AS (
    SELECT product_id, channel, nx, x_first, y_first, dx, dy,
           unnest(pixels) AS val, unnest(generate_series(0, len(pixels) - 1)) AS k
    FROM v
)
, px AS (SELECT product_id, channel, CAST(k // nx AS INTEGER) AS y, CAST(k % nx AS INTEGER) AS x,
       x_first + CAST(k % nx AS INTEGER) * dx AS x_geostationary,
       y_first + CAST(k // nx AS INTEGER) * dy AS y_geostationary,
       CASE WHEN isnan(val) THEN NULL ELSE CAST(val AS DOUBLE) END AS value
FROM x),
ch AS (SELECT channel, CAST(channel_index AS INTEGER) AS channel_index FROM (VALUES ('IR_016', 0), ('IR_039', 1), ('IR_087', 2), ('IR_097', 3), ('IR_108', 4), ('IR_120', 5), ('IR_134', 6), ('VIS006', 7), ('VIS008', 8), ('WV_062', 9), ('WV_073', 10)) ch(channel, channel_index)),
nh AS (SELECT * FROM px WHERE channel IN (SELECT channel FROM ch)),
pos AS (SELECT DISTINCT product_id, y, x FROM nh)
SELECT pos.product_id, ch.channel, ch.channel_index, pos.y, pos.x, nh.value
FROM pos CROSS JOIN ch LEFT JOIN nh ON nh.product_id = pos.product_id AND nh.channel = ch.channel AND nh.y = pos.y AND nh.x = pos.x
