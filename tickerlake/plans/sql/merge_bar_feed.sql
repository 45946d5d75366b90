-- The bars table after merging the whole feed into an empty store.
WITH good AS (
    SELECT symbol, interval, ts, open, high, low, close, adj_close, coalesce(volume, 0) AS volume,
           fetched_at, source
    FROM bar_feed
    WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
      AND NOT low > high AND (volume IS NULL OR volume >= 0))
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, interval, ts ORDER BY fetched_at DESC,
        source DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
        close DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM good)
WHERE rn = 1
