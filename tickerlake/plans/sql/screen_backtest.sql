-- Hits per trade date and rule when every daily bar is screened as the latest one.
WITH daily AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT symbol, ts, open, high, low, close, adj_close, volume, fetched_at, source,
               row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, source DESC,
                   close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                   low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM bar_feed WHERE interval = '1d')
    WHERE rn = 1),
screen AS (SELECT symbol, ts, adj_close, coalesce(volume, 0) AS volume FROM daily
           WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)),
feat0 AS (SELECT * FROM (WITH feat AS (
    SELECT symbol, ts, adj_close, volume,
           CAST(sum(CAST(adj_close AS DECIMAL(20, 8))) OVER w100 AS DOUBLE) / count(adj_close) OVER w100 AS ma,
           lag(adj_close) OVER w AS adj_close_prev,
           CAST(sum(CAST(adj_close AS DECIMAL(20, 8))) OVER p100 AS DOUBLE) / count(adj_close) OVER p100 AS ma_prev,
           median(volume) OVER p6 AS median_6, count(volume) OVER p6 AS n_6,
           median(volume) OVER p20 AS median_20, count(volume) OVER p20 AS n_20,
           lead(ts) OVER w IS NULL AS is_last
    FROM screen
    WINDOW w AS (PARTITION BY symbol ORDER BY ts),
           w100 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
           p100 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING),
           p6 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
           p20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)) SELECT * FROM feat)),
feat AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS trade_date FROM feat0),
hits AS (
    SELECT symbol, 'cross_above' AS rule, trade_date FROM feat
        WHERE adj_close > ma AND adj_close_prev < ma_prev
    UNION ALL SELECT symbol, 'near_rising', trade_date FROM feat
        WHERE ma_prev IS NOT NULL AND adj_close <> 0 AND abs(adj_close - ma) / adj_close < 0.02 AND ma > ma_prev
    UNION ALL SELECT symbol, 'near_falling', trade_date FROM feat
        WHERE ma_prev IS NOT NULL AND adj_close <> 0 AND abs(adj_close - ma) / adj_close < 0.02 AND ma <= ma_prev
    UNION ALL SELECT symbol, 'volume_spike', trade_date FROM feat WHERE n_6 >= 6 AND volume > 3 * median_6
    UNION ALL SELECT symbol, 'volume_dry', trade_date FROM feat WHERE n_20 >= 20 AND volume < median_20 / 3)
SELECT trade_date, rule, count(*) AS n_hits, min(symbol) AS first_symbol FROM hits GROUP BY 1, 2
