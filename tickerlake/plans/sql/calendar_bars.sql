-- Daily bars rolled into weeks starting Monday, in the symbol's local dates.
WITH daily AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT symbol, ts, open, high, low, close, adj_close, volume, fetched_at, source,
               row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, source DESC,
                   close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                   low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM bar_feed WHERE interval = '1d')
    WHERE rn = 1), zones AS (SELECT upper(trim(symbol)) AS symbol, min(exchange_tz) AS zone FROM listings GROUP BY 1),
b AS (SELECT d.*, CAST(timezone(coalesce(z.zone, 'UTC'), d.ts) AS DATE) AS trade_date
      FROM daily d LEFT JOIN zones z USING (symbol))
SELECT symbol, CAST(date_trunc('week', trade_date) AS DATE) AS period_start, arg_min(open, ts) FILTER (WHERE open IS NOT NULL AND NOT isnan(open)) AS open,
       max(high) FILTER (WHERE NOT isnan(high)) AS high, min(low) FILTER (WHERE NOT isnan(low)) AS low,
       arg_max(close, ts) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS close,
       arg_max(adj_close, ts) FILTER (WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)) AS adj_close,
       coalesce(sum(volume), 0) AS volume,
       count(*) AS n_days
FROM b GROUP BY 1, 2
