-- Each symbol's newest usable chart: bars full-outer-joined to dividends and splits on ts.
WITH c AS (
    SELECT payload_id, symbol, fetched_at,
           CAST(CASE WHEN json_valid(body) THEN json_extract(body, '$.chart.result[0]') END AS JSON) AS r
    FROM payloads WHERE kind = 'chart'), newest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM c WHERE symbol IS NOT NULL AND json_extract(r, '$.timestamp') IS NOT NULL)
    WHERE rn = 1), a AS (
    SELECT payload_id, symbol,
           CAST(json_extract(r, '$.timestamp') AS BIGINT[]) AS t,
           CAST(json_extract(r, '$.indicators.quote[0].open') AS DOUBLE[]) AS o,
           CAST(json_extract(r, '$.indicators.quote[0].high') AS DOUBLE[]) AS h,
           CAST(json_extract(r, '$.indicators.quote[0].low') AS DOUBLE[]) AS l,
           CAST(json_extract(r, '$.indicators.quote[0].close') AS DOUBLE[]) AS cl,
           CAST(json_extract(r, '$.indicators.quote[0].volume') AS DOUBLE[]) AS v,
           CAST(json_extract(r, '$.indicators.adjclose[0].adjclose') AS DOUBLE[]) AS adj,
           CAST(json_extract(r, '$.meta.priceHint') AS INTEGER) AS price_hint
    FROM newest WHERE json_extract(r, '$.timestamp') IS NOT NULL),
bars AS (
    SELECT payload_id, i - 1 AS pos, symbol, to_timestamp(t[i]) AS ts, o[i] AS open, h[i] AS high,
           l[i] AS low, cl[i] AS close, coalesce(adj[i], cl[i]) AS adj_close,
           CAST(v[i] AS BIGINT) AS volume, price_hint
    FROM a, LATERAL range(1, len(a.t) + 1) AS g(i)), last_bars AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY pos DESC) AS rn FROM bars)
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
SELECT symbol, ts, open, high, low, close, adj_close, volume,
       coalesce(dividend, 0.0) AS dividend, coalesce(split_ratio, 0.0) AS split_ratio
FROM last_bars FULL JOIN acts USING (symbol, ts)
