-- Per daily bar: adjusted close, its 100-bar mean, and both one bar earlier.
WITH daily AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT symbol, ts, open, high, low, close, adj_close, volume, fetched_at, source,
               row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, source DESC,
                   close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                   low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM bar_feed WHERE interval = '1d')
    WHERE rn = 1),
bars AS (SELECT symbol, ts, adj_close FROM daily WHERE adj_close IS NOT NULL AND NOT isnan(adj_close))
SELECT symbol, ts, adj_close,
       CAST(sum(CAST(adj_close AS DECIMAL(20, 8))) OVER w100 AS DOUBLE) / count(adj_close) OVER w100 AS ma,
       lag(adj_close) OVER w AS adj_close_prev,
       CAST(sum(CAST(adj_close AS DECIMAL(20, 8))) OVER p100 AS DOUBLE) / count(adj_close) OVER p100 AS ma_prev
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY ts),
       w100 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
       p100 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
