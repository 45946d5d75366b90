-- Every symbol on the timestamps of the symbol with the most daily bars.
WITH daily AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT symbol, ts, open, high, low, close, adj_close, volume, fetched_at, source,
               row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, source DESC,
                   close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                   low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM bar_feed WHERE interval = '1d')
    WHERE rn = 1),
ref AS (SELECT symbol FROM daily GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1),
grid AS (SELECT s.symbol, r.ts FROM (SELECT DISTINCT symbol FROM daily) s,
         (SELECT ts FROM daily WHERE symbol = (SELECT symbol FROM ref)) r)
SELECT g.symbol, g.ts, d.open, d.high, d.low, d.close, d.adj_close, d.volume
FROM grid g LEFT JOIN daily d USING (symbol, ts)
