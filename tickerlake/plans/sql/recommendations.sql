-- Analyst rating changes per symbol in time order, from the newest quote page.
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
FROM f
