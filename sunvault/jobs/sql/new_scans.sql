-- January 2024 RSS scans whose key is not among the keys of RSS scans sensed before 15 January.
WITH p AS (SELECT DISTINCT ON (product_id) product_id, sensing_start, sensing_end FROM sat_products WHERE satellite = 'rss'),
q AS (SELECT *, epoch_us(sensing_end) AS us, CAST(floor(epoch_us(sensing_end) / 300000000) AS BIGINT) AS q FROM p),
k AS (
    SELECT product_id, sensing_start,
           timezone('UTC', make_timestamp((q + CASE WHEN us - q * 300000000 > 150000000
                                                  OR (us - q * 300000000 = 150000000 AND q % 2 = 1) THEN 1 ELSE 0 END)
                                           * 300000000)) AS scan_time
    FROM q
)
SELECT product_id, scan_time FROM k
WHERE sensing_start >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND sensing_start < TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND scan_time NOT IN (SELECT scan_time FROM k WHERE sensing_start < TIMESTAMPTZ '2024-01-15 00:00:00+00')
