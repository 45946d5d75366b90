-- Newest payload per (symbol, kind) and the number of fetches.
SELECT symbol, kind, payload_id, fetched_at, body, n_fetches FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, kind ORDER BY fetched_at DESC, payload_id DESC) AS rn,
           count(*) OVER (PARTITION BY symbol, kind) AS n_fetches
    FROM payloads WHERE symbol IS NOT NULL)
WHERE rn = 1
