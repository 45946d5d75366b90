-- Correlation of daily returns for every pair of symbols that shares a watch list.
WITH good AS (
    SELECT symbol, interval, ts, open, high, low, close, adj_close, coalesce(volume, 0) AS volume,
           fetched_at, source
    FROM bar_feed
    WHERE NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
      AND NOT low > high AND (volume IS NULL OR volume >= 0)),
bars AS (
    SELECT symbol, ts, adj_close, volume FROM good WHERE interval = '1d'
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, source DESC, open DESC, high DESC, low DESC,
        close DESC, adj_close DESC NULLS LAST, volume DESC) = 1),
priced AS (SELECT * FROM bars WHERE adj_close > 0 AND isfinite(adj_close)),
lists AS (SELECT *, list_distinct(list_filter(string_split_regex(upper(coalesce(symbols_text, '')), '[,\s]+'), lambda x: x <> '')) AS syms
          FROM watchlists),
days AS (SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS d, arg_max(adj_close, ts) AS p FROM priced GROUP BY 1, 2),
moves AS (SELECT * FROM (SELECT symbol, d, p / lag(p) OVER (PARTITION BY symbol ORDER BY d) - 1 AS ret FROM days)
          WHERE ret IS NOT NULL),
held AS (SELECT watch_id, unnest(syms) AS symbol FROM lists),
pairs AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_lists
          FROM held a JOIN held b ON a.watch_id = b.watch_id AND a.symbol < b.symbol GROUP BY ALL)
SELECT symbol_a, symbol_b, n_lists, count(*) AS n_days,
       CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
FROM pairs JOIN moves a ON a.symbol = symbol_a JOIN moves b ON b.symbol = symbol_b AND b.d = a.d
GROUP BY ALL HAVING count(*) >= 2
