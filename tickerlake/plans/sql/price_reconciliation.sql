-- Closes of the bar feed, chart responses and legacy quotes side by side per exchange-local date.
WITH chart AS (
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
    FROM a, LATERAL range(1, len(a.t) + 1) AS g(i)),
legacy AS (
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
    FROM x),
zones AS (SELECT upper(trim(symbol)) AS symbol, min(exchange_tz) AS zone FROM listings GROUP BY 1),
closes AS (
    SELECT 1 AS src, b.symbol, CAST(timezone(coalesce(zone, 'UTC'), ts) AS DATE) AS d, fetched_at, close
    FROM bar_feed b LEFT JOIN zones USING (symbol) WHERE interval = '1d'
    UNION ALL
    SELECT 2, c.symbol, CAST(timezone(coalesce(exchange_tz, 'UTC'), ts) AS DATE), fetched_at, close
    FROM chart c JOIN payloads p USING (payload_id)
    WHERE CASE WHEN json_valid(p.body) THEN
        json_extract_string(p.body, '$.chart.result[0].meta.dataGranularity') = '1d' END
    UNION ALL
    SELECT 3, l.symbol, trade_date, fetched_at, close FROM legacy l JOIN payloads p USING (payload_id)),
newest AS (
    SELECT src, upper(trim(symbol)) AS symbol, d, close FROM closes
    WHERE trim(symbol) <> '' AND d IS NOT NULL AND NOT isnan(close)
    QUALIFY row_number() OVER (PARTITION BY src, upper(trim(symbol)), d ORDER BY fetched_at DESC, close DESC) = 1)
SELECT symbol, d AS trade_date, max(close) FILTER (src = 1) AS feed_close, max(close) FILTER (src = 2) AS chart_close,
       max(close) FILTER (src = 3) AS legacy_close, count(*) AS n_sources,
       CASE WHEN count(*) > 1 AND min(close) > 0 THEN (max(close) - min(close)) / min(close) END AS spread
FROM newest GROUP BY symbol, d
