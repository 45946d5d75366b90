-- Adjusted close and volume from legacy quote responses (one object or a newest-first list).
WITH q AS (
    SELECT payload_id, symbol, json_extract(body, '$.query.results.quote') AS q
    FROM payloads WHERE kind = 'legacy_quote' AND json_valid(body)),
l AS (
    SELECT payload_id, symbol,
           CAST(CASE json_type(q) WHEN 'ARRAY' THEN q ELSE json_array(q) END AS JSON[]) AS items
    FROM q WHERE q IS NOT NULL AND json_type(q) IN ('ARRAY', 'OBJECT')),
x AS (SELECT payload_id, symbol, i, items[i] AS o FROM l, LATERAL range(1, len(l.items) + 1) g(i))
SELECT payload_id, CAST(i - 1 AS INTEGER) AS pos,
       coalesce(json_extract_string(o, '$.Symbol'), symbol) AS symbol,
       CAST(try_strptime(json_extract_string(o, '$.Date'), '%Y-%m-%d') AS DATE) AS trade_date,
       TRY_CAST(replace(json_extract_string(o, '$.Close'), ',', '') AS DOUBLE) AS close,
       TRY_CAST(replace(json_extract_string(o, '$.Adj_Close'), ',', '') AS DOUBLE) AS adj_close,
       CAST(TRY_CAST(replace(json_extract_string(o, '$.Volume'), ',', '') AS DOUBLE) AS BIGINT) AS volume
FROM x
