-- Daily bars divided by close / adj_close; close replaced by the adjusted close.
WITH daily AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT symbol, ts, open, high, low, close, adj_close, volume, fetched_at, source,
               row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, source DESC,
                   close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                   low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM bar_feed WHERE interval = '1d')
    WHERE rn = 1),
ok AS (
    SELECT *, close IS NOT NULL AND NOT isnan(close) AND close <> 0
              AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND adj_close <> 0 AS ok,
           close / adj_close AS r
    FROM daily)
SELECT symbol, ts,
       CASE WHEN ok THEN open / r END AS open, CASE WHEN ok THEN high / r END AS high,
       CASE WHEN ok THEN low / r END AS low, CASE WHEN ok THEN adj_close END AS close, volume
FROM ok
