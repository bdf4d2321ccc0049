-- The RSS collection's products sensed in January 2024, numbered by sensing start then id.
WITH p AS (
    SELECT DISTINCT ON (product_id) product_id, sensing_start, sensing_end, entries
    FROM sat_products
    WHERE collection = 'msg-rss-native'
      AND sensing_start >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
      AND sensing_start < TIMESTAMPTZ '2024-02-01 00:00:00+00'
)
SELECT product_id, CAST(row_number() OVER (ORDER BY sensing_start, product_id) AS INTEGER) AS position,
       sensing_start, sensing_end, entries
FROM p
