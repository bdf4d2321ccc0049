-- A product is accepted when exactly one entry ends in .nat (case-sensitive).
WITH p AS (SELECT DISTINCT ON (product_id) product_id, entries FROM sat_products),
f AS (SELECT product_id, list_filter(entries, lambda e: suffix(e, '.nat')) AS n FROM p)
SELECT product_id, len(n) = 1 AS accepted,
       CASE WHEN len(n) = 1 THEN n[1] END AS payload,
       CASE WHEN len(n) = 0 THEN 'none' WHEN len(n) > 1 THEN 'several' END AS reason
FROM f
