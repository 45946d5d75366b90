-- Returns 5 and 20 bars after every hit of the screen rules, and after any bar.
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
feat AS (
    SELECT adj_close, volume,
           CAST(sum(CAST(adj_close AS DECIMAL(28, 10))) OVER w100 AS DOUBLE) / count(*) OVER w100 AS ma,
           CAST(sum(CAST(adj_close AS DECIMAL(28, 10))) OVER p100 AS DOUBLE) / count(*) OVER p100 AS ma_prev,
           lag(adj_close) OVER w AS adj_close_prev,
           median(volume) OVER p6 AS median_6, count(volume) OVER p6 AS n_6,
           median(volume) OVER p20 AS median_20, count(volume) OVER p20 AS n_20,
           lead(adj_close, 5) OVER w AS p5, lead(adj_close, 20) OVER w AS p20
    FROM priced
    WINDOW w AS (PARTITION BY symbol ORDER BY ts),
           w100 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
           p100 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING),
           p6 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
           p20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)),
hits AS (
    SELECT 'all' AS rule, * FROM feat
    UNION ALL SELECT 'cross_above', * FROM feat WHERE adj_close > ma AND adj_close_prev < ma_prev
    UNION ALL SELECT 'near_rising', * FROM feat WHERE abs(adj_close - ma) / adj_close < 0.02 AND ma > ma_prev
    UNION ALL SELECT 'near_falling', * FROM feat WHERE abs(adj_close - ma) / adj_close < 0.02 AND ma <= ma_prev
    UNION ALL SELECT 'volume_spike', * FROM feat WHERE n_6 >= 6 AND volume > 3 * median_6
    UNION ALL SELECT 'volume_dry', * FROM feat WHERE n_20 >= 20 AND volume < median_20 / 3),
returns AS (SELECT rule, 5 AS horizon, p5 / adj_close - 1 AS ret FROM hits WHERE p5 IS NOT NULL
            UNION ALL SELECT rule, 20, p20 / adj_close - 1 FROM hits WHERE p20 IS NOT NULL)
SELECT rule, horizon, count(*) AS n_hits, avg(ret) AS mean_return, median(ret) AS median_return,
       avg(CASE WHEN ret > 0 THEN 1.0 ELSE 0.0 END) AS win_rate
FROM returns GROUP BY 1, 2
