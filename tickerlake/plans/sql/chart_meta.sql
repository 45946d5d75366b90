-- Exchange zone, price precision and granularity from each symbol's newest chart with meta.
WITH c AS (
    SELECT payload_id, symbol, fetched_at,
           CAST(CASE WHEN json_valid(body) THEN json_extract(body, '$.chart.result[0]') END AS JSON) AS r
    FROM payloads WHERE kind = 'chart')
SELECT symbol, payload_id, json_extract_string(r, '$.meta.exchangeTimezoneName') AS exchange_tz,
       CAST(json_extract(r, '$.meta.priceHint') AS INTEGER) AS price_hint,
       json_extract_string(r, '$.meta.dataGranularity') AS granularity
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) AS rn
      FROM c WHERE symbol IS NOT NULL AND json_extract(r, '$.meta') IS NOT NULL)
WHERE rn = 1
