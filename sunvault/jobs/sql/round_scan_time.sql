-- Scan end rounded to the nearest five minutes since the epoch, ties to the even multiple.
WITH p AS (SELECT DISTINCT ON (product_id) product_id, satellite, sensing_end FROM sat_products),
q AS (SELECT *, epoch_us(sensing_end) AS us, CAST(floor(epoch_us(sensing_end) / 300000000) AS BIGINT) AS q FROM p)
SELECT product_id, satellite, sensing_end,
       timezone('UTC', make_timestamp((q + CASE WHEN us - q * 300000000 > 150000000
                                              OR (us - q * 300000000 = 150000000 AND q % 2 = 1) THEN 1 ELSE 0 END)
                                       * 300000000)) AS scan_time
FROM q
