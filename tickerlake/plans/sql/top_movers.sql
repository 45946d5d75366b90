-- Each day's top 100 gainers, losers and most active symbols.
WITH daily AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT symbol, ts, open, high, low, close, adj_close, volume, fetched_at, source,
               row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, source DESC,
                   close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                   low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM bar_feed WHERE interval = '1d')
    WHERE rn = 1),
b AS (SELECT symbol, ts, close, volume, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev
      FROM daily WHERE close IS NOT NULL AND NOT isnan(close)),
m AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS trade_date, symbol, close, volume,
             CASE WHEN prev <> 0 THEN 100.0 * (close / prev - 1) END AS pct_change FROM b),
r AS (
    SELECT trade_date, 'gainers' AS list, row_number() OVER (PARTITION BY trade_date
           ORDER BY pct_change DESC, symbol) AS rank, symbol, close, pct_change, volume
    FROM m WHERE pct_change IS NOT NULL
    UNION ALL
    SELECT trade_date, 'losers', row_number() OVER (PARTITION BY trade_date
           ORDER BY pct_change ASC, symbol), symbol, close, pct_change, volume
    FROM m WHERE pct_change IS NOT NULL
    UNION ALL
    SELECT trade_date, 'active', row_number() OVER (PARTITION BY trade_date
           ORDER BY volume DESC, symbol), symbol, close, pct_change, volume
    FROM m WHERE volume IS NOT NULL)
SELECT trade_date, list, CAST(rank AS INTEGER) AS rank, symbol, close, pct_change, volume
FROM r WHERE rank <= 100
