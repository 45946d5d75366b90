-- Returns after each firm's rating changes, also less what all symbols returned meanwhile.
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
later AS (SELECT symbol, d, 5 AS horizon, lead(p, 5) OVER w / p - 1 AS ret FROM days WINDOW w AS (PARTITION BY symbol ORDER BY d)
          UNION ALL
          SELECT symbol, d, 20, lead(p, 20) OVER w / p - 1 FROM days WINDOW w AS (PARTITION BY symbol ORDER BY d)),
market AS (SELECT d, horizon, avg(ret) AS market FROM later GROUP BY ALL),
ranked AS (
WITH p AS (
    SELECT payload_id, symbol, fetched_at, regexp_extract(body, 'root\.App\.main = (.*?);\n', 1) AS js
    FROM payloads WHERE kind = 'quote_page' AND contains(body, 'root.App.main = ')),
s AS (
    SELECT payload_id, symbol, fetched_at,
           json_extract(js, '$.context.dispatcher.stores.QuoteSummaryStore') AS st
    FROM p WHERE json_valid(js)), ns AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM s WHERE symbol IS NOT NULL)
    WHERE rn = 1),
h AS (SELECT symbol, unnest(CAST(json_extract(st, '$.upgradeDowngradeHistory.history') AS JSON[])) AS x
      FROM ns WHERE json_extract(st, '$.upgradeDowngradeHistory.history') IS NOT NULL),
f AS (SELECT symbol, to_timestamp(CAST(CAST(json_extract(x, '$.epochGradeDate') AS DOUBLE) AS BIGINT)) AS graded_at,
             json_extract_string(x, '$.firm') AS firm, json_extract_string(x, '$.toGrade') AS to_grade,
             json_extract_string(x, '$.fromGrade') AS from_grade, json_extract_string(x, '$.action') AS action
      FROM h)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY graded_at NULLS FIRST, firm NULLS FIRST,
                                       to_grade NULLS FIRST, from_grade NULLS FIRST, action NULLS FIRST) AS INTEGER) AS rank,
       graded_at, firm, to_grade, from_grade, action
FROM f),
changes AS (SELECT DISTINCT symbol, graded_at, firm, to_grade, from_grade, action FROM ranked),
entries AS (SELECT c.*, (SELECT min(d) FROM days WHERE days.symbol = c.symbol
                         AND d > CAST(c.graded_at AT TIME ZONE 'UTC' AS DATE)) AS d FROM changes c)
SELECT firm, action, horizon, count(*) AS n_changes, avg(ret) AS mean_return, avg(ret - market) AS mean_excess
FROM entries JOIN later USING (symbol, d) JOIN market USING (d, horizon) WHERE ret IS NOT NULL GROUP BY ALL
