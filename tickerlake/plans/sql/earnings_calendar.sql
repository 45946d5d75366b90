-- Upcoming earnings dates and estimates from every quote page.
WITH p AS (
    SELECT payload_id, symbol, fetched_at, regexp_extract(body, 'root\.App\.main = (.*?);\n', 1) AS js
    FROM payloads WHERE kind = 'quote_page' AND contains(body, 'root.App.main = ')),
s AS (
    SELECT payload_id, symbol, fetched_at,
           json_extract(js, '$.context.dispatcher.stores.QuoteSummaryStore') AS st
    FROM p WHERE json_valid(js)),
c AS (SELECT payload_id, symbol, json_extract(st, '$.calendarEvents.earnings') AS e FROM s
      WHERE json_extract(st, '$.calendarEvents.earnings') IS NOT NULL),
d AS (SELECT *, CAST(json_extract(e, '$.earningsDate') AS JSON[]) AS ds FROM c)
SELECT payload_id, symbol, CAST(i - 1 AS INTEGER) AS pos,
       to_timestamp(CAST(CAST(coalesce(json_extract(ds[i], '$.raw'), ds[i]) AS DOUBLE) AS BIGINT))
           AS earnings_date,
       TRY_CAST(json_extract_string(CASE WHEN json_type(json_extract(e, '$.earningsAverage')) = 'OBJECT'
                THEN json_extract(e, '$.earningsAverage.raw') ELSE json_extract(e, '$.earningsAverage') END, '$') AS DOUBLE) AS earnings_avg,
       TRY_CAST(json_extract_string(CASE WHEN json_type(json_extract(e, '$.earningsLow')) = 'OBJECT'
                THEN json_extract(e, '$.earningsLow.raw') ELSE json_extract(e, '$.earningsLow') END, '$') AS DOUBLE) AS earnings_low,
       TRY_CAST(json_extract_string(CASE WHEN json_type(json_extract(e, '$.earningsHigh')) = 'OBJECT'
                THEN json_extract(e, '$.earningsHigh.raw') ELSE json_extract(e, '$.earningsHigh') END, '$') AS DOUBLE) AS earnings_high,
       TRY_CAST(json_extract_string(CASE WHEN json_type(json_extract(e, '$.revenueAverage')) = 'OBJECT'
                THEN json_extract(e, '$.revenueAverage.raw') ELSE json_extract(e, '$.revenueAverage') END, '$') AS DOUBLE) AS revenue_avg
FROM d, LATERAL range(1, len(d.ds) + 1) g(i)
