-- Watch lists split into distinct upper-case symbols, flagged when listed.
WITH pieces AS (
    SELECT DISTINCT watch_id, s AS symbol
    FROM (SELECT watch_id, unnest(regexp_split_to_array(upper(symbols_text), '[,\s]+')) AS s
          FROM watchlists WHERE symbols_text IS NOT NULL)
    WHERE s <> ''),
known AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM listings)
SELECT p.watch_id, p.symbol, k.symbol IS NOT NULL AS known
FROM pieces p LEFT JOIN known k USING (symbol)
