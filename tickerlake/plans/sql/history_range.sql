-- Daily bars of the last month up to the newest daily bar date (default period).
WITH daily AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT symbol, ts, open, high, low, close, adj_close, volume, fetched_at, source,
               row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, source DESC,
                   close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                   low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM bar_feed WHERE interval = '1d')
    WHERE rn = 1),
hi AS (SELECT max(CAST(ts AT TIME ZONE 'UTC' AS DATE)) + 1 AS hi FROM bar_feed WHERE interval = '1d')
SELECT symbol, ts, open, high, low, close, adj_close, volume
FROM daily, hi
WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) < hi.hi
  AND CAST(ts AT TIME ZONE 'UTC' AS DATE) >= CAST(hi.hi - INTERVAL 1 MONTH AS DATE)
