-- Daily bars made from the regular session's intraday bars, by the exchange's own date.
WITH zones AS (SELECT upper(trim(symbol)) AS symbol, min(exchange_tz) AS zone FROM listings GROUP BY 1),
good AS (
    SELECT symbol, interval, ts, open, high, low, close, adj_close, coalesce(volume, 0) AS volume FROM bar_feed
    WHERE interval IN ('1m', '15m') AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
      AND NOT low > high AND (volume IS NULL OR volume >= 0)
    QUALIFY row_number() OVER (PARTITION BY symbol, interval, ts ORDER BY fetched_at DESC, source DESC, open DESC, high DESC,
        low DESC, close DESC, adj_close DESC NULLS LAST, coalesce(volume, 0) DESC) = 1),
l AS (SELECT good.*, zone, timezone(zone, ts) AS t FROM good JOIN zones USING (symbol))
SELECT symbol, interval, CAST(t AS DATE) AS trade_date, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, arg_max_null(adj_close, ts) AS adj_close, sum(volume) AS volume,
       sum(close * volume) / nullif(sum(volume), 0) AS vwap, count(*) AS n_bars
FROM l JOIN (SELECT DISTINCT * FROM session_hours) s ON exchange_tz = zone AND session = 'regular'
  AND hour(t) * 60 + minute(t) >= start_minute AND hour(t) * 60 + minute(t) < end_minute
GROUP BY symbol, interval, CAST(t AS DATE)
