-- Latest revision of every (symbol, interval, ts) of the bar feed.
SELECT symbol, interval, ts, open, high, low, close, adj_close, volume, fetched_at, source FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, interval, ts ORDER BY fetched_at DESC,
        source DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
        low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM bar_feed)
WHERE rn = 1
