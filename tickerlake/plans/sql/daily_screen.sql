-- The daily report: latest-bar screen hits with names and ratios per universe.
WITH daily AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT symbol, ts, open, high, low, close, adj_close, volume, fetched_at, source,
               row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, source DESC,
                   close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                   low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM bar_feed WHERE interval = '1d')
    WHERE rn = 1), screen AS (
    SELECT symbol, ts, adj_close, coalesce(volume, 0) AS volume FROM daily
    WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
      AND ts < CAST((SELECT max(CAST(ts AT TIME ZONE 'UTC' AS DATE)) FROM bar_feed
                     WHERE interval = '1d') + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'),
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
feat AS (SELECT *, NULL AS trade_date FROM feat0 WHERE is_last),
hits AS (
    SELECT symbol, 'cross_above' AS rule, trade_date FROM feat
        WHERE adj_close > ma AND adj_close_prev < ma_prev
    UNION ALL SELECT symbol, 'near_rising', trade_date FROM feat
        WHERE ma_prev IS NOT NULL AND adj_close <> 0 AND abs(adj_close - ma) / adj_close < 0.02 AND ma > ma_prev
    UNION ALL SELECT symbol, 'near_falling', trade_date FROM feat
        WHERE ma_prev IS NOT NULL AND adj_close <> 0 AND abs(adj_close - ma) / adj_close < 0.02 AND ma <= ma_prev
    UNION ALL SELECT symbol, 'volume_spike', trade_date FROM feat WHERE n_6 >= 6 AND volume > 3 * median_6
    UNION ALL SELECT symbol, 'volume_dry', trade_date FROM feat WHERE n_20 >= 20 AND volume < median_20 / 3),
members AS (SELECT universe, upper(trim(symbol)) AS symbol, min(company_name) AS company_name
            FROM listings GROUP BY 1, 2),
t AS (
    SELECT payload_id, kind, symbol,
           regexp_extract_all(body, '(?s)<table\b[^>]*>.*?</table>') AS tables
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM payloads WHERE kind = 'ratios_page' AND symbol IS NOT NULL) WHERE rn = 1)),
t1 AS (SELECT payload_id, kind, symbol, i - 1 AS table_pos, tables[i] AS tb
       FROM t, LATERAL range(1, len(t.tables) + 1) g(i)),
t2 AS (SELECT *, regexp_extract(tb, '^<table\b[^>]*\bclass=["'']([^"'']*)["'']', 1) AS cls,
              len(regexp_extract_all(regexp_extract(tb, '(?s)<thead\b[^>]*>(.*?)</thead>', 1),
                                     '<tr\b')) AS n_head,
              regexp_extract_all(tb, '(?s)<tr\b[^>]*>(.*?)</tr>', 1) AS trs
       FROM t1),
r AS (SELECT payload_id, kind, symbol, table_pos, cls, n_head, j - 1 AS row_pos, trs[j] AS tr
      FROM t2, LATERAL range(1, len(t2.trs) + 1) g(j)),
c AS (SELECT *, regexp_extract_all(tr, '(?s)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1) AS raw_cells,
             len(regexp_extract_all(tr, '<td\b')) AS n_td, len(regexp_extract_all(tr, '<th\b')) AS n_th
      FROM r),
prow AS (
SELECT payload_id, kind, symbol, CAST(table_pos AS INTEGER) AS table_pos,
       CAST(row_pos AS INTEGER) AS row_pos, nullif(cls, '') AS table_class,
       row_pos < n_head OR (n_th > 0 AND n_td = 0) AS is_header,
       list_transform(raw_cells, lambda x: trim(
           replace(replace(replace(replace(replace(replace(replace(
               regexp_replace(x, '<[^>]*>', '', 'g'),
               '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#x27;', ''''),
               '&#39;', ''''), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(13))) AS cells
FROM c),
tr AS (SELECT *, dense_rank() OVER (PARTITION BY payload_id ORDER BY table_pos) AS table_rank
       FROM prow WHERE table_class = 'full vertical'),
pairs AS (
    SELECT payload_id, symbol, table_rank, row_pos, 0 AS pair, cells[1] AS attribute, cells[2] AS value_text
    FROM tr WHERE table_rank <= 2
    UNION ALL
    SELECT payload_id, symbol, table_rank, row_pos, 1, cells[3], cells[4] FROM tr WHERE table_rank <= 2),
ratios AS (
    SELECT payload_id, symbol, attribute, value_text, CASE WHEN regexp_matches(replace(trim(value_text), ',', ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(replace(trim(value_text), ',', '') AS DOUBLE) END AS value_num FROM (
        SELECT *, row_number() OVER (PARTITION BY payload_id, attribute
                                     ORDER BY table_rank, row_pos DESC, pair DESC, value_text) AS rn
        FROM pairs WHERE attribute IS NOT NULL AND attribute <> '')
    WHERE rn = 1),
fund AS (SELECT symbol, max(value_num) FILTER (WHERE attribute = 'P/E Ratio') AS pe_ratio,
                max(value_num) FILTER (WHERE attribute = 'ROCE (%)') AS roce
         FROM ratios GROUP BY 1),
run_day AS (SELECT max(CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS as_of FROM bar_feed WHERE interval = '1d')
SELECT run_day.as_of, m.universe, h.rule, h.symbol, m.company_name, f.ts, f.adj_close, f.ma, f.volume,
       fund.pe_ratio, fund.roce
FROM hits h JOIN members m USING (symbol) JOIN feat f ON f.symbol = h.symbol
LEFT JOIN fund ON fund.symbol = h.symbol, run_day
