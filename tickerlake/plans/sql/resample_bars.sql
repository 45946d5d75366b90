-- Fifteen-minute bars rolled into thirty-minute bars aligned to UTC midnight.
WITH b AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, source DESC,
                   close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                   low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM bar_feed WHERE interval = '15m')
    WHERE rn = 1)
SELECT symbol, to_timestamp(floor(epoch(ts) / 1800) * 1800) AS bucket_start, arg_min(open, ts) FILTER (WHERE open IS NOT NULL AND NOT isnan(open)) AS open,
       max(high) FILTER (WHERE NOT isnan(high)) AS high, min(low) FILTER (WHERE NOT isnan(low)) AS low,
       arg_max(close, ts) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS close,
       arg_max(adj_close, ts) FILTER (WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)) AS adj_close,
       coalesce(sum(volume), 0) AS volume
FROM b GROUP BY 1, 2
