-- Rescaled pixels rounded to the nearest binary16 value, ties to even.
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
b AS (SELECT *, CASE channel WHEN 'IR_016' THEN -2.5118103 WHEN 'IR_039' THEN -64.83977 WHEN 'IR_087' THEN 63.404694 WHEN 'IR_097' THEN 2.844452 WHEN 'IR_108' THEN 199.10002 WHEN 'IR_120' THEN -17.254883 WHEN 'IR_134' THEN -26.29155 WHEN 'VIS006' THEN -1.1009827 WHEN 'VIS008' THEN -2.4184198 WHEN 'WV_062' THEN 199.57048 WHEN 'WV_073' THEN 198.95093 WHEN 'HRV' THEN -1.2278595 END AS lo, CASE channel WHEN 'IR_016' THEN 69.60857 WHEN 'IR_039' THEN 339.15588 WHEN 'IR_087' THEN 340.26526 WHEN 'IR_097' THEN 317.86752 WHEN 'IR_108' THEN 313.2767 WHEN 'IR_120' THEN 315.99194 WHEN 'IR_134' THEN 274.82297 WHEN 'VIS006' THEN 93.786545 WHEN 'VIS008' THEN 101.34922 WHEN 'WV_062' THEN 249.91806 WHEN 'WV_073' THEN 286.96323 WHEN 'HRV' THEN 103.90016 END AS hi FROM px),
s AS (SELECT product_id, channel, y, x,
             CAST(CAST(CASE WHEN value IS NOT NULL THEN least(greatest((value - lo) / (hi - lo), 0.0), 1.0) END AS FLOAT) AS DOUBLE) AS r
      FROM b)
SELECT product_id, channel, y, x, CAST(CASE WHEN r IS NULL THEN NULL WHEN r = 0 THEN r ELSE round_even(r / pow(2.0, greatest(CASE WHEN pow(2.0, floor(log2(abs(r))) + 1) <= abs(r) THEN floor(log2(abs(r))) + 1 WHEN pow(2.0, floor(log2(abs(r)))) > abs(r) THEN floor(log2(abs(r))) - 1 ELSE floor(log2(abs(r))) END, -14) - 10), 0) * pow(2.0, greatest(CASE WHEN pow(2.0, floor(log2(abs(r))) + 1) <= abs(r) THEN floor(log2(abs(r))) + 1 WHEN pow(2.0, floor(log2(abs(r)))) > abs(r) THEN floor(log2(abs(r))) - 1 ELSE floor(log2(abs(r))) END, -14) - 10) END AS FLOAT) AS value FROM s
