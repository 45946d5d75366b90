-- Dated dividend amounts from every chart response's dividend map.
WITH c AS (
    SELECT payload_id, symbol, fetched_at,
           CAST(CASE WHEN json_valid(body) THEN json_extract(body, '$.chart.result[0]') END AS JSON) AS r
    FROM payloads WHERE kind = 'chart'),
d AS (SELECT payload_id, symbol, json_extract(r, '$.events.dividends') AS m FROM c
      WHERE json_extract(r, '$.events.dividends') IS NOT NULL),
e AS (SELECT payload_id, symbol, m, unnest(json_keys(m)) AS k FROM d)
SELECT payload_id, symbol,
       to_timestamp(CAST(json_extract(m, '$."' || k || '".date') AS BIGINT)) AS ts,
       CAST(json_extract(m, '$."' || k || '".amount') AS DOUBLE) AS dividend
FROM e WHERE CAST(json_extract(m, '$."' || k || '".amount') AS DOUBLE) IS NOT NULL
