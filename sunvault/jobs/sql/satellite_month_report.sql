-- Coverage and image quality per satellite and month, January to March 2024.
WITH i AS (SELECT DISTINCT ON (product_id, channel) * FROM sat_images),
v AS (SELECT * FROM i WHERE len(pixels) = ny * nx),
x AS (
    SELECT product_id, channel, satellite, end_time, nx, x_first, y_first, dx, dy,
           unnest(pixels) AS val, unnest(generate_series(0, len(pixels) - 1)) AS k
    FROM v
),
px AS (
    SELECT product_id, channel, satellite, end_time, CAST(k % nx AS INTEGER) AS x,
           x_first + CAST(k % nx AS INTEGER) * dx AS xg, y_first + CAST(k // nx AS INTEGER) * dy AS yg,
           CASE WHEN isnan(val) THEN NULL ELSE val END AS value
    FROM x
),
r AS (
    SELECT product_id, channel, any_value(satellite) AS satellite, any_value(end_time) AS end_time, count(*) AS pixels,
           count(*) FILTER (WHERE value IS NULL) AS missing, count(DISTINCT x) AS columns
    FROM px WHERE xg BETWEEN -996133.85 AND -480064.6 AND yg BETWEEN 4512606.3 AND 5058679.8
    GROUP BY product_id, channel
),
q AS (SELECT *, epoch_us(end_time) AS us, CAST(floor(epoch_us(end_time) / 300000000) AS BIGINT) AS q FROM r),
f AS (
SELECT product_id, channel, satellite,
       timezone('UTC', make_timestamp((q + CASE WHEN us - q * 300000000 > 150000000
                                              OR (us - q * 300000000 = 150000000 AND q % 2 = 1) THEN 1 ELSE 0 END)
                                       * 300000000)) AS scan_time,
       pixels, missing, missing / pixels AS null_fraction, missing / columns AS nulls_per_x
FROM q
),
qs AS (
    SELECT satellite, date_trunc('month', timezone('UTC', scan_time)) AS month_start,
           count(*) AS images, count(*) FILTER (WHERE null_fraction > 0.05) AS failing
    FROM f GROUP BY ALL
),
cal AS (
    SELECT s.satellite, s.cadence, m.month_start,
           CAST(floor(date_diff('minute', m.month_start, m.month_start + INTERVAL 1 MONTH) / s.cadence) AS BIGINT) AS expected
    FROM (VALUES ('rss', 5), ('odegree', 15), ('iodc', 15)) s(satellite, cadence),
         (VALUES (TIMESTAMP '2024-01-01'), (TIMESTAMP '2024-02-01'), (TIMESTAMP '2024-03-01')) m(month_start)
),
found AS (
    SELECT satellite, date_trunc('month', timezone('UTC', sensing_start)) AS month_start, count(DISTINCT product_id) AS found
    FROM sat_products GROUP BY ALL
)
SELECT c.satellite, timezone('UTC', c.month_start) AS month_start, coalesce(fo.found, 0) AS found, c.expected,
       c.expected - coalesce(fo.found, 0) AS missing,
       coalesce(qs.images, 0) AS images, coalesce(qs.failing, 0) AS failing,
       qs.failing / qs.images AS failing_share
FROM cal c LEFT JOIN found fo USING (satellite, month_start) LEFT JOIN qs USING (satellite, month_start)
