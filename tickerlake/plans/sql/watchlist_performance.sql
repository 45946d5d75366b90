-- Mean return of every watch list's symbols since it was made, beside that of all symbols.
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
dates AS (SELECT DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS since FROM watchlists),
since AS (SELECT symbol, since, arg_max(adj_close, ts) / arg_min(adj_close, ts) - 1 AS ret
          FROM priced JOIN dates ON CAST(ts AT TIME ZONE 'UTC' AS DATE) > since GROUP BY ALL),
market AS (SELECT since, avg(ret) AS market_return FROM since GROUP BY since),
own AS (SELECT watch_id, count(*) AS n, avg(ret) AS mean_return
        FROM (SELECT watch_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS since, unnest(syms) AS symbol FROM lists)
        JOIN since USING (since, symbol) GROUP BY watch_id)
SELECT watch_id, owner, created_at, len(syms) AS n_symbols, coalesce(n, 0) AS n_priced, mean_return, market_return
FROM lists LEFT JOIN own USING (watch_id) LEFT JOIN market ON since = CAST(created_at AT TIME ZONE 'UTC' AS DATE)
