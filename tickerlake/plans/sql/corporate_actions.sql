-- Each symbol's dated dividends and splits from its newest usable chart.
WITH c AS (
    SELECT payload_id, symbol, fetched_at,
           CAST(CASE WHEN json_valid(body) THEN json_extract(body, '$.chart.result[0]') END AS JSON) AS r
    FROM payloads WHERE kind = 'chart'), newest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM c WHERE symbol IS NOT NULL AND json_extract(r, '$.timestamp') IS NOT NULL)
    WHERE rn = 1), dm AS (SELECT symbol, json_extract(r, '$.events.dividends') AS m FROM newest
       WHERE json_extract(r, '$.events.dividends') IS NOT NULL),
divs AS (
    SELECT symbol, ts, sum(amount) AS dividend FROM (
        SELECT symbol, to_timestamp(CAST(json_extract(m, '$."' || k || '".date') AS BIGINT)) AS ts,
               CAST(json_extract(m, '$."' || k || '".amount') AS DOUBLE) AS amount
        FROM (SELECT symbol, m, unnest(json_keys(m)) AS k FROM dm))
    WHERE amount IS NOT NULL GROUP BY 1, 2),
sm AS (SELECT symbol, json_extract(r, '$.events.splits') AS m FROM newest
       WHERE json_extract(r, '$.events.splits') IS NOT NULL),
splits AS (
    SELECT symbol, ts, max(CASE WHEN den <> 0 THEN num / den END) AS split_ratio FROM (
        SELECT symbol, to_timestamp(CAST(json_extract(m, '$."' || k || '".date') AS BIGINT)) AS ts,
               CAST(json_extract(m, '$."' || k || '".numerator') AS DOUBLE) AS num,
               CAST(json_extract(m, '$."' || k || '".denominator') AS DOUBLE) AS den
        FROM (SELECT symbol, m, unnest(json_keys(m)) AS k FROM sm))
    GROUP BY 1, 2),
acts AS (SELECT * FROM divs FULL JOIN splits USING (symbol, ts))
SELECT symbol, ts, coalesce(dividend, 0.0) AS dividend, coalesce(split_ratio, 0.0) AS split_ratio
FROM acts WHERE coalesce(dividend, 0.0) <> 0 OR coalesce(split_ratio, 0.0) <> 0
