-- One row per timestamp position of every chart response.
WITH c AS (
    SELECT payload_id, symbol, fetched_at,
           CAST(CASE WHEN json_valid(body) THEN json_extract(body, '$.chart.result[0]') END AS JSON) AS r
    FROM payloads WHERE kind = 'chart'),
a AS (
    SELECT payload_id, symbol,
           CAST(json_extract(r, '$.timestamp') AS BIGINT[]) AS t,
           CAST(json_extract(r, '$.indicators.quote[0].open') AS DOUBLE[]) AS o,
           CAST(json_extract(r, '$.indicators.quote[0].high') AS DOUBLE[]) AS h,
           CAST(json_extract(r, '$.indicators.quote[0].low') AS DOUBLE[]) AS l,
           CAST(json_extract(r, '$.indicators.quote[0].close') AS DOUBLE[]) AS cl,
           CAST(json_extract(r, '$.indicators.quote[0].volume') AS DOUBLE[]) AS v,
           CAST(json_extract(r, '$.indicators.adjclose[0].adjclose') AS DOUBLE[]) AS adj,
           json_extract_string(r, '$.meta.exchangeTimezoneName') AS exchange_tz,
           CAST(json_extract(r, '$.meta.priceHint') AS INTEGER) AS price_hint
    FROM c WHERE json_extract(r, '$.timestamp') IS NOT NULL)
SELECT payload_id, CAST(i - 1 AS INTEGER) AS pos, symbol, to_timestamp(t[i]) AS ts,
       o[i] AS open, h[i] AS high, l[i] AS low, cl[i] AS close, coalesce(adj[i], cl[i]) AS adj_close,
       CAST(v[i] AS BIGINT) AS volume, exchange_tz, price_hint
FROM a, LATERAL range(1, len(a.t) + 1) AS g(i)
