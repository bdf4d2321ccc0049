-- January 2024 of the RSS HRV channel, rescaled and rounded to half precision.
WITH prod AS (
    SELECT DISTINCT ON (product_id) product_id, satellite, sensing_start, sensing_end, entries FROM sat_products
    WHERE satellite = 'rss' AND sensing_start >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND sensing_start < TIMESTAMPTZ '2024-02-01 00:00:00+00'
),
acc AS (
    SELECT product_id, satellite, date_trunc('month', timezone('UTC', sensing_start)) AS month_start,
           epoch_us(sensing_end) AS us, CAST(floor(epoch_us(sensing_end) / 300000000) AS BIGINT) AS q
    FROM prod WHERE len(list_filter(entries, lambda e: suffix(e, '.nat'))) = 1
),
keyed AS (SELECT product_id, satellite, month_start, timezone('UTC', make_timestamp((q + CASE WHEN us - q * 300000000 > 150000000
                                              OR (us - q * 300000000 = 150000000 AND q % 2 = 1) THEN 1 ELSE 0 END)
                                       * 300000000)) AS scan_time FROM acc),
scans AS (
    SELECT k.* FROM keyed k
    JOIN (SELECT satellite, scan_time, min(product_id) AS product_id FROM keyed GROUP BY ALL) m
      USING (satellite, scan_time, product_id)
),
imgs AS (SELECT DISTINCT ON (product_id, channel) * FROM sat_images WHERE product_id IN (SELECT product_id FROM scans)),
bad AS (SELECT DISTINCT product_id FROM imgs WHERE len(pixels) <> ny * nx),
ch AS (SELECT channel, CAST(channel_index AS INTEGER) AS channel_index FROM (VALUES ('HRV', 0)) c(channel, channel_index)),
good AS (SELECT * FROM imgs WHERE product_id NOT IN (SELECT product_id FROM bad) AND channel IN (SELECT channel FROM ch)),
x AS (
    SELECT product_id, channel, nx, x_first, y_first, dx, dy,
           unnest(pixels) AS val, unnest(generate_series(0, len(pixels) - 1)) AS k
    FROM good
),
px AS (
    SELECT product_id, channel, CAST(k // nx AS INTEGER) AS y, CAST(k % nx AS INTEGER) AS x,
           x_first + CAST(k % nx AS INTEGER) * dx AS x_geostationary,
           y_first + CAST(k // nx AS INTEGER) * dy AS y_geostationary,
           CASE WHEN isnan(val) THEN NULL ELSE CAST(val AS DOUBLE) END AS value
    FROM x
),
b AS (SELECT *, CASE channel WHEN 'IR_016' THEN -2.5118103 WHEN 'IR_039' THEN -64.83977 WHEN 'IR_087' THEN 63.404694 WHEN 'IR_097' THEN 2.844452 WHEN 'IR_108' THEN 199.10002 WHEN 'IR_120' THEN -17.254883 WHEN 'IR_134' THEN -26.29155 WHEN 'VIS006' THEN -1.1009827 WHEN 'VIS008' THEN -2.4184198 WHEN 'WV_062' THEN 199.57048 WHEN 'WV_073' THEN 198.95093 WHEN 'HRV' THEN -1.2278595 END AS lo, CASE channel WHEN 'IR_016' THEN 69.60857 WHEN 'IR_039' THEN 339.15588 WHEN 'IR_087' THEN 340.26526 WHEN 'IR_097' THEN 317.86752 WHEN 'IR_108' THEN 313.2767 WHEN 'IR_120' THEN 315.99194 WHEN 'IR_134' THEN 274.82297 WHEN 'VIS006' THEN 93.786545 WHEN 'VIS008' THEN 101.34922 WHEN 'WV_062' THEN 249.91806 WHEN 'WV_073' THEN 286.96323 WHEN 'HRV' THEN 103.90016 END AS hi FROM px),
s AS (SELECT product_id, channel, y, x,
             CAST(CAST(CASE WHEN value IS NOT NULL THEN least(greatest((value - lo) / (hi - lo), 0.0), 1.0) END AS FLOAT) AS DOUBLE) AS r
      FROM b),
qv AS (SELECT product_id, channel, y, x, CAST(CASE WHEN r IS NULL THEN NULL WHEN r = 0 THEN r ELSE round_even(r / pow(2.0, greatest(CASE WHEN pow(2.0, floor(log2(abs(r))) + 1) <= abs(r) THEN floor(log2(abs(r))) + 1 WHEN pow(2.0, floor(log2(abs(r)))) > abs(r) THEN floor(log2(abs(r))) - 1 ELSE floor(log2(abs(r))) END, -14) - 10), 0) * pow(2.0, greatest(CASE WHEN pow(2.0, floor(log2(abs(r))) + 1) <= abs(r) THEN floor(log2(abs(r))) + 1 WHEN pow(2.0, floor(log2(abs(r)))) > abs(r) THEN floor(log2(abs(r))) - 1 ELSE floor(log2(abs(r))) END, -14) - 10) END AS FLOAT) AS value FROM s),
pos AS (
    SELECT product_id, y, x, max(x_geostationary) AS x_geostationary, max(y_geostationary) AS y_geostationary
    FROM px GROUP BY product_id, y, x
)
SELECT sc.scan_time, ch.channel, ch.channel_index, pos.y, pos.x, pos.x_geostationary, pos.y_geostationary, qv.value
FROM pos JOIN scans sc USING (product_id) CROSS JOIN ch
LEFT JOIN qv ON qv.product_id = pos.product_id AND qv.channel = ch.channel AND qv.y = pos.y AND qv.x = pos.x
