-- Close of each symbol's newest bar with a usable close, any interval.
SELECT symbol, ts, close FROM (
    SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol
        ORDER BY ts DESC, fetched_at DESC, source DESC, close DESC) AS rn
    FROM bar_feed WHERE close IS NOT NULL AND NOT isnan(close))
WHERE rn = 1
