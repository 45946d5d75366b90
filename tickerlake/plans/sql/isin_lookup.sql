-- ISIN per symbol from its newest search response.
WITH n AS (
    SELECT symbol, body FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM payloads WHERE kind = 'isin_search' AND symbol IS NOT NULL)
    WHERE rn = 1),
e AS (SELECT symbol, body,
             list_filter(regexp_extract_all(body, '"([^"]*)"', 1), lambda x: contains(x, '|')) AS entries
      FROM n),
p AS (SELECT symbol, body,
             list_filter(entries, lambda x: split_part(x, '|', 1) = symbol) AS own,
             list_filter(entries, lambda x: split_part(x, '|', 1) = '') AS blank
      FROM e)
SELECT symbol,
       nullif(CASE WHEN contains(symbol, '-') OR contains(symbol, '^') THEN NULL
                   WHEN len(own) > 0 THEN split_part(own[1], '|', 2)
                   WHEN len(blank) > 0 AND contains(body, symbol) THEN split_part(blank[1], '|', 2)
              END, '') AS isin
FROM p
