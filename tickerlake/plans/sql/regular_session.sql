-- Intraday bars inside their exchange's regular session.
WITH zones AS (SELECT upper(trim(symbol)) AS symbol, min(exchange_tz) AS zone FROM listings GROUP BY 1),
b AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, interval, ts ORDER BY fetched_at DESC,
                   source DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                   low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM bar_feed WHERE interval IN ('1m', '15m'))
    WHERE rn = 1),
l AS (SELECT b.*, z.zone, hour(timezone(z.zone, b.ts)) * 60 + minute(timezone(z.zone, b.ts)) AS m
      FROM b JOIN zones z USING (symbol))
SELECT l.symbol, l.interval, l.ts, s.session, l.open, l.high, l.low, l.close, l.volume
FROM l JOIN session_hours s ON s.exchange_tz = l.zone AND s.session = 'regular'
     AND l.m >= s.start_minute AND l.m < s.end_minute
