-- One row per symbol known to listings, saved responses, the bar feed or an exchange directory.
WITH directory AS (
    WITH l AS (
        SELECT payload_id, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines
        FROM payloads WHERE kind = 'directory'),
    x AS (SELECT payload_id, i AS line_no, rtrim(lines[i], chr(13)) AS line
          FROM l, LATERAL range(1, len(l.lines) + 1) g(i)),
    y AS (SELECT *, min(line_no) OVER (PARTITION BY payload_id) AS first_line FROM x WHERE line <> '')
    SELECT payload_id, CAST(line_no AS INTEGER) AS line_no, split_part(line, '|', 1) AS symbol,
           nullif(split_part(line, '|', 2), '') AS security_name,
           coalesce(split_part(line, '|', 7) = 'Y', false) AS etf
    FROM y WHERE line_no <> first_line AND NOT starts_with(line, 'File Creation Time')),
isins AS (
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
    FROM p),
l AS (SELECT upper(trim(symbol)) AS symbol, universe, company_name, exchange_tz, trim(sector) AS sector,
             trim(industry) AS industry FROM listings),
class AS (SELECT symbol, sector, industry FROM l QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY sector NULLS LAST, industry NULLS LAST) = 1),
listed AS (SELECT symbol, min(company_name) AS name, min(exchange_tz) AS tz,
                  list_sort(list(DISTINCT universe)) AS universes FROM l GROUP BY 1),
dir AS (SELECT upper(trim(symbol)) AS symbol, min(security_name) AS name FROM directory GROUP BY 1),
zone AS (SELECT upper(trim(symbol)) AS symbol, json_extract_string(body, '$.chart.result[0].meta.exchangeTimezoneName') AS tz
         FROM payloads WHERE kind = 'chart' AND json_valid(body) AND tz IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY fetched_at DESC, payload_id DESC) = 1),
span AS (SELECT upper(trim(symbol)) AS symbol, min(ts) AS first_ts, max(ts) AS last_ts FROM bar_feed GROUP BY 1),
known AS (SELECT symbol FROM l UNION SELECT upper(trim(symbol)) FROM payloads UNION SELECT symbol FROM dir
          UNION SELECT symbol FROM span)
SELECT symbol, coalesce(listed.name, dir.name) AS company_name, sector, industry,
       coalesce(zone.tz, listed.tz) AS exchange_tz, isin, coalesce(universes, []) AS universes,
       dir.symbol IS NOT NULL AS in_directory, first_ts, last_ts
FROM known LEFT JOIN listed USING (symbol) LEFT JOIN class USING (symbol) LEFT JOIN dir USING (symbol)
     LEFT JOIN zone USING (symbol) LEFT JOIN isins USING (symbol) LEFT JOIN span USING (symbol)
WHERE symbol <> ''
