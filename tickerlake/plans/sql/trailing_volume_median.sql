-- Per daily bar: exact medians of the previous 6 and 20 volumes.
WITH daily AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT symbol, ts, open, high, low, close, adj_close, volume, fetched_at, source,
               row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, source DESC,
                   close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                   low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM bar_feed WHERE interval = '1d')
    WHERE rn = 1),
bars AS (SELECT symbol, ts, coalesce(volume, 0) AS volume FROM daily
         WHERE adj_close IS NOT NULL AND NOT isnan(adj_close))
SELECT symbol, ts, volume, median(volume) OVER p6 AS median_6, median(volume) OVER p20 AS median_20,
       CAST(count(volume) OVER p20 AS INTEGER) AS n_prev
FROM bars
WINDOW p6 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
       p20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
