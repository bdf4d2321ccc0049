-- Missing share of every image inside the validation region.
WITH i AS (SELECT DISTINCT ON (product_id, channel) * FROM sat_images),
v AS (SELECT * FROM i WHERE len(pixels) = ny * nx),
x AS (
    SELECT product_id, channel, end_time, nx, x_first, y_first, dx, dy,
           unnest(pixels) AS val, unnest(generate_series(0, len(pixels) - 1)) AS k
    FROM v
),
px AS (
    SELECT product_id, channel, end_time, CAST(k % nx AS INTEGER) AS x,
           x_first + CAST(k % nx AS INTEGER) * dx AS xg, y_first + CAST(k // nx AS INTEGER) * dy AS yg,
           CASE WHEN isnan(val) THEN NULL ELSE val END AS value
    FROM x
),
r AS (
    SELECT product_id, channel, any_value(end_time) AS end_time, count(*) AS pixels,
           count(*) FILTER (WHERE value IS NULL) AS missing, count(DISTINCT x) AS columns
    FROM px WHERE xg BETWEEN -996133.85 AND -480064.6 AND yg BETWEEN 4512606.3 AND 5058679.8
    GROUP BY product_id, channel
),
q AS (SELECT *, epoch_us(end_time) AS us, CAST(floor(epoch_us(end_time) / 300000000) AS BIGINT) AS q FROM r)
SELECT product_id, channel,
       timezone('UTC', make_timestamp((q + CASE WHEN us - q * 300000000 > 150000000
                                              OR (us - q * 300000000 = 150000000 AND q % 2 = 1) THEN 1 ELSE 0 END)
                                       * 300000000)) AS scan_time,
       pixels, missing, missing / pixels AS null_fraction, missing / columns AS nulls_per_x
FROM q
