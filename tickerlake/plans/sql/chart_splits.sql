-- Dated splits from every chart response: ratio as a number and as text.
WITH c AS (
    SELECT payload_id, symbol, fetched_at,
           CAST(CASE WHEN json_valid(body) THEN json_extract(body, '$.chart.result[0]') END AS JSON) AS r
    FROM payloads WHERE kind = 'chart'),
d AS (SELECT payload_id, symbol, json_extract(r, '$.events.splits') AS m FROM c
      WHERE json_extract(r, '$.events.splits') IS NOT NULL),
e AS (SELECT payload_id, symbol, m, unnest(json_keys(m)) AS k FROM d),
f AS (SELECT payload_id, symbol,
             to_timestamp(CAST(json_extract(m, '$."' || k || '".date') AS BIGINT)) AS ts,
             CAST(json_extract(m, '$."' || k || '".numerator') AS DOUBLE) AS numerator,
             CAST(json_extract(m, '$."' || k || '".denominator') AS DOUBLE) AS denominator,
             json_extract_string(m, '$."' || k || '".splitRatio') AS split_text
      FROM e)
SELECT payload_id, symbol, ts, numerator, denominator,
       CASE WHEN denominator <> 0 THEN numerator / denominator END AS split_ratio, split_text
FROM f
