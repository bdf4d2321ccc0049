-- The yyyyMMddHHmmss time in the last 14 characters before the first dot of each entry.
WITH e AS (SELECT DISTINCT product_id, entry FROM (SELECT product_id, unnest(entries) AS entry FROM sat_products)),
s AS (SELECT *, split_part(entry, '.', 1) AS stem FROM e)
SELECT product_id, entry,
       CASE WHEN length(stem) >= 14 AND regexp_full_match(right(stem, 14), '\d{14}')
            THEN timezone('UTC', try_strptime(right(stem, 14), '%Y%m%d%H%M%S')) END AS name_time
FROM s
