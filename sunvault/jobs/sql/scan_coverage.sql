-- Scans found per satellite and month, January to March 2024, against the cadence.
WITH cal AS (
    SELECT s.satellite, s.cadence, m.month_start,
           CAST(floor(date_diff('minute', m.month_start, m.month_start + INTERVAL 1 MONTH) / s.cadence) AS BIGINT) AS expected
    FROM (VALUES ('rss', 5), ('odegree', 15), ('iodc', 15)) s(satellite, cadence),
         (VALUES (TIMESTAMP '2024-01-01'), (TIMESTAMP '2024-02-01'), (TIMESTAMP '2024-03-01')) m(month_start)
),
found AS (
    SELECT satellite, date_trunc('month', timezone('UTC', sensing_start)) AS month_start, count(DISTINCT product_id) AS found
    FROM sat_products GROUP BY ALL
)
SELECT c.satellite, timezone('UTC', c.month_start) AS month_start, coalesce(f.found, 0) AS found, c.expected,
       c.expected - coalesce(f.found, 0) AS missing
FROM cal c LEFT JOIN found f USING (satellite, month_start)
