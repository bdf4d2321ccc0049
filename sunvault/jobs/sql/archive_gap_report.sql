-- Windows from October 2023 that ended by 15 May 2024, minus each archive's latest ones, holding no data.
WITH archives(dataset, lag) AS (VALUES ('rss', 0), ('odegree', 0), ('iodc', 0), ('gfs', 1), ('ecmwf_ens', 3), ('cams', 2)),
cal AS (
    SELECT dataset, lag, s, s + INTERVAL 1 MONTH AS e
    FROM archives, generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-05-01', INTERVAL 1 MONTH) g(s) WHERE dataset <> 'cams'
    UNION ALL
    SELECT dataset, lag, s, s + INTERVAL 7 DAY
    FROM archives, generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-05-15', INTERVAL 7 DAY) g(s) WHERE dataset = 'cams'
),
ended AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY s DESC) AS back FROM cal WHERE e <= TIMESTAMP '2024-05-15'
)
SELECT dataset, timezone('UTC', s) AS window_start, timezone('UTC', e) AS window_end
FROM ended w
WHERE back > lag
  AND NOT EXISTS (SELECT 1 FROM sat_products p WHERE p.satellite = w.dataset AND date_trunc('month', timezone('UTC', p.sensing_start::TIMESTAMPTZ)) = w.s)
  AND NOT EXISTS (SELECT 1 FROM nwp_cells n WHERE n.model = w.dataset AND date_trunc('month', timezone('UTC', n.init_time::TIMESTAMPTZ)) = w.s)
  AND NOT EXISTS (
      SELECT 1 FROM landed_files f
      WHERE w.dataset = 'cams' AND f.size_bytes > 0
        AND regexp_full_match(f.path, 'cams/' || strftime(w.s, '%Y%m%d') || '-' || strftime(w.e, '%Y%m%d') || '_[^/]+[.]nc[.]zip')
  )
