-- Distinct option expiries per symbol from response epochs and page drop-downs.
WITH j AS (
    SELECT symbol,
           unnest(CAST(json_extract(body, '$.optionChain.result[0].expirationDates') AS DOUBLE[])) AS e
    FROM payloads WHERE kind = 'options' AND json_valid(body)),
p AS (
    SELECT symbol, unnest(regexp_extract_all(body, '<option\b[^>]*>([^<]*)</option>', 1)) AS t
    FROM payloads WHERE kind = 'options_page'),
d AS (
    SELECT symbol, CAST(to_timestamp(CAST(e AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS expiration FROM j
    UNION ALL
    SELECT symbol, CAST(try_strptime(trim(t), '%B %-d, %Y') AS DATE) FROM p)
SELECT DISTINCT symbol, expiration FROM d WHERE symbol IS NOT NULL AND expiration IS NOT NULL
