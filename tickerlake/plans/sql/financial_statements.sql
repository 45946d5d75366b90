-- Statement items per period from every quote page's embedded state.
WITH p AS (
    SELECT payload_id, symbol, fetched_at, regexp_extract(body, 'root\.App\.main = (.*?);\n', 1) AS js
    FROM payloads WHERE kind = 'quote_page' AND contains(body, 'root.App.main = ')),
s AS (
    SELECT payload_id, symbol, fetched_at,
           json_extract(js, '$.context.dispatcher.stores.QuoteSummaryStore') AS st
    FROM p WHERE json_valid(js)), mods AS (
    SELECT * FROM (VALUES
        ('incomeStatementHistory', 'income', 'yearly', 'incomeStatementHistory'),
        ('incomeStatementHistoryQuarterly', 'income', 'quarterly', 'incomeStatementHistory'),
        ('balanceSheetHistory', 'balance', 'yearly', 'balanceSheetStatements'),
        ('balanceSheetHistoryQuarterly', 'balance', 'quarterly', 'balanceSheetStatements'),
        ('cashflowStatementHistory', 'cashflow', 'yearly', 'cashflowStatements'),
        ('cashflowStatementHistoryQuarterly', 'cashflow', 'quarterly', 'cashflowStatements'))
        t(module, statement, freq, arr)),
recs AS (
    SELECT payload_id, symbol, statement, freq,
           unnest(CAST(json_extract(st, '$."' || module || '"."' || arr || '"') AS JSON[])) AS rec
    FROM s, mods
    WHERE json_extract(st, '$."' || module || '"."' || arr || '"') IS NOT NULL),
keyed AS (
    SELECT payload_id, symbol, statement, freq, rec, json_keys(rec) AS ks FROM recs),
items AS (
    SELECT payload_id, symbol, statement, freq, rec, ks[i] AS item, i - 1 AS item_pos
    FROM keyed, LATERAL range(1, len(keyed.ks) + 1) g(i)),
vals AS (
    SELECT *, json_extract(rec, '$."' || item || '"') AS v,
           json_extract(rec, '$.endDate') AS e FROM items),
raw AS (
    SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN json_extract(v, '$.raw') ELSE v END AS rv,
           json_extract_string(CASE WHEN json_type(e) = 'OBJECT' THEN json_extract(e, '$.raw') ELSE e END,
                               '$') AS et
    FROM vals),
statements AS (
    SELECT payload_id, symbol, statement, freq,
           CASE WHEN regexp_matches(et, '^-?[0-9]+(\.[0-9]+)?$')
                THEN CAST(to_timestamp(floor(CAST(et AS DOUBLE))) AT TIME ZONE 'UTC' AS DATE)
                ELSE CAST(try_strptime(et, '%Y-%m-%d') AS DATE) END AS period_end,
           item, CAST(item_pos AS INTEGER) AS item_pos,
           CASE WHEN regexp_matches(json_extract_string(rv, '$'), '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
                THEN CAST(json_extract_string(rv, '$') AS DOUBLE) END AS value
    FROM raw WHERE item NOT IN ('maxAge', 'endDate'))
SELECT * FROM statements
