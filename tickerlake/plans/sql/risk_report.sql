-- Volatility, market beta and deepest fall of every symbol over its daily history.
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
days AS (SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS d, arg_max(adj_close, ts) AS p FROM priced GROUP BY 1, 2),
moves AS (SELECT symbol, d, p / lag(p) OVER w - 1 AS ret, p / max(p) OVER w - 1 AS fall
          FROM days WINDOW w AS (PARTITION BY symbol ORDER BY d)),
market AS (SELECT d, avg(ret) AS m FROM moves GROUP BY d)
SELECT symbol, count(ret) AS n_returns, stddev_samp(ret) AS volatility,
       CASE WHEN count(ret) >= 2 AND var_samp(m) FILTER (ret IS NOT NULL) > 0
            THEN covar_samp(ret, m) / var_samp(m) FILTER (ret IS NOT NULL) END AS beta,
       min(fall) AS max_drawdown
FROM moves JOIN market USING (d) GROUP BY symbol
