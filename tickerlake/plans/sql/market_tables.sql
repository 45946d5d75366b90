-- Mover and crypto tables with numeric change, volumes, market cap and supply.
WITH t AS (
    SELECT payload_id, kind, symbol,
           regexp_extract_all(body, '(?s)<table\b[^>]*>.*?</table>') AS tables
    FROM payloads WHERE kind IN ('movers_page', 'crypto_page')),
t1 AS (SELECT payload_id, kind, symbol, i - 1 AS table_pos, tables[i] AS tb
       FROM t, LATERAL range(1, len(t.tables) + 1) g(i)),
t2 AS (SELECT *, regexp_extract(tb, '^<table\b[^>]*\bclass=["'']([^"'']*)["'']', 1) AS cls,
              len(regexp_extract_all(regexp_extract(tb, '(?s)<thead\b[^>]*>(.*?)</thead>', 1),
                                     '<tr\b')) AS n_head,
              regexp_extract_all(tb, '(?s)<tr\b[^>]*>(.*?)</tr>', 1) AS trs
       FROM t1),
r AS (SELECT payload_id, kind, symbol, table_pos, cls, n_head, j - 1 AS row_pos, trs[j] AS tr
      FROM t2, LATERAL range(1, len(t2.trs) + 1) g(j)),
c AS (SELECT *, regexp_extract_all(tr, '(?s)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1) AS raw_cells,
             len(regexp_extract_all(tr, '<td\b')) AS n_td, len(regexp_extract_all(tr, '<th\b')) AS n_th
      FROM r),
rows AS (
SELECT payload_id, kind, symbol, CAST(table_pos AS INTEGER) AS table_pos,
       CAST(row_pos AS INTEGER) AS row_pos, nullif(cls, '') AS table_class,
       row_pos < n_head OR (n_th > 0 AND n_td = 0) AS is_header,
       list_transform(raw_cells, lambda x: trim(
           replace(replace(replace(replace(replace(replace(replace(
               regexp_replace(x, '<[^>]*>', '', 'g'),
               '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#x27;', ''''),
               '&#39;', ''''), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(13))) AS cells
FROM c),
h AS (SELECT *, first(CASE WHEN is_header THEN cells END IGNORE NULLS)
          OVER (PARTITION BY payload_id, table_pos ORDER BY row_pos
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS header FROM rows WHERE table_pos = 0),
d AS (SELECT *, CAST(row_number() OVER (PARTITION BY payload_id, table_pos ORDER BY row_pos) - 1 AS INTEGER) AS pos
      FROM h WHERE NOT is_header AND header IS NOT NULL),
market AS (
    SELECT payload_id, kind, pos, CASE WHEN list_position(header, 'Symbol') > 0 THEN cells[list_position(header, 'Symbol')] END AS symbol, CASE WHEN list_position(header, 'Name') > 0 THEN cells[list_position(header, 'Name')] END AS name,
           CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, 'Price (Intraday)') > 0 THEN cells[list_position(header, 'Price (Intraday)')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$') THEN CASE regexp_extract(replace(trim(CASE WHEN list_position(header, 'Price (Intraday)') > 0 THEN cells[list_position(header, 'Price (Intraday)')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 4) WHEN 'k' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Price (Intraday)') > 0 THEN cells[list_position(header, 'Price (Intraday)')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e3 WHEN 'M' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Price (Intraday)') > 0 THEN cells[list_position(header, 'Price (Intraday)')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e6 WHEN 'B' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Price (Intraday)') > 0 THEN cells[list_position(header, 'Price (Intraday)')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e9 WHEN 'T' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Price (Intraday)') > 0 THEN cells[list_position(header, 'Price (Intraday)')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e12 WHEN '%' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Price (Intraday)') > 0 THEN cells[list_position(header, 'Price (Intraday)')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) / 100.0 ELSE CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Price (Intraday)') > 0 THEN cells[list_position(header, 'Price (Intraday)')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) END END AS price, CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, 'Change') > 0 THEN cells[list_position(header, 'Change')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$') THEN CASE regexp_extract(replace(trim(CASE WHEN list_position(header, 'Change') > 0 THEN cells[list_position(header, 'Change')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 4) WHEN 'k' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Change') > 0 THEN cells[list_position(header, 'Change')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e3 WHEN 'M' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Change') > 0 THEN cells[list_position(header, 'Change')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e6 WHEN 'B' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Change') > 0 THEN cells[list_position(header, 'Change')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e9 WHEN 'T' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Change') > 0 THEN cells[list_position(header, 'Change')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e12 WHEN '%' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Change') > 0 THEN cells[list_position(header, 'Change')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) / 100.0 ELSE CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Change') > 0 THEN cells[list_position(header, 'Change')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) END END AS change,
           CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, '% Change') > 0 THEN cells[list_position(header, '% Change')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))%$') THEN CAST(regexp_replace(regexp_extract(replace(trim(CASE WHEN list_position(header, '% Change') > 0 THEN cells[list_position(header, '% Change')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))%$', 1), '^\+', '') AS DOUBLE) END AS pct_change, CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, 'Volume') > 0 THEN cells[list_position(header, 'Volume')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$') THEN CASE regexp_extract(replace(trim(CASE WHEN list_position(header, 'Volume') > 0 THEN cells[list_position(header, 'Volume')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 4) WHEN 'k' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Volume') > 0 THEN cells[list_position(header, 'Volume')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e3 WHEN 'M' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Volume') > 0 THEN cells[list_position(header, 'Volume')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e6 WHEN 'B' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Volume') > 0 THEN cells[list_position(header, 'Volume')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e9 WHEN 'T' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Volume') > 0 THEN cells[list_position(header, 'Volume')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e12 WHEN '%' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Volume') > 0 THEN cells[list_position(header, 'Volume')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) / 100.0 ELSE CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Volume') > 0 THEN cells[list_position(header, 'Volume')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) END END AS volume,
           CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true) > 0 THEN cells[list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true)] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$') THEN CASE regexp_extract(replace(trim(CASE WHEN list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true) > 0 THEN cells[list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true)] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 4) WHEN 'k' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true) > 0 THEN cells[list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true)] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e3 WHEN 'M' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true) > 0 THEN cells[list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true)] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e6 WHEN 'B' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true) > 0 THEN cells[list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true)] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e9 WHEN 'T' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true) > 0 THEN cells[list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true)] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e12 WHEN '%' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true) > 0 THEN cells[list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true)] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) / 100.0 ELSE CAST(regexp_extract(replace(trim(CASE WHEN list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true) > 0 THEN cells[list_position(list_transform(header, lambda h: contains(h, 'Avg Vol')), true)] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) END END AS avg_volume, CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, 'Market Cap') > 0 THEN cells[list_position(header, 'Market Cap')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$') THEN CASE regexp_extract(replace(trim(CASE WHEN list_position(header, 'Market Cap') > 0 THEN cells[list_position(header, 'Market Cap')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 4) WHEN 'k' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Market Cap') > 0 THEN cells[list_position(header, 'Market Cap')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e3 WHEN 'M' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Market Cap') > 0 THEN cells[list_position(header, 'Market Cap')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e6 WHEN 'B' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Market Cap') > 0 THEN cells[list_position(header, 'Market Cap')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e9 WHEN 'T' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Market Cap') > 0 THEN cells[list_position(header, 'Market Cap')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e12 WHEN '%' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Market Cap') > 0 THEN cells[list_position(header, 'Market Cap')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) / 100.0 ELSE CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Market Cap') > 0 THEN cells[list_position(header, 'Market Cap')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) END END AS market_cap,
           CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, 'Circulating Supply') > 0 THEN cells[list_position(header, 'Circulating Supply')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$') THEN CASE regexp_extract(replace(trim(CASE WHEN list_position(header, 'Circulating Supply') > 0 THEN cells[list_position(header, 'Circulating Supply')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 4) WHEN 'k' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Circulating Supply') > 0 THEN cells[list_position(header, 'Circulating Supply')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e3 WHEN 'M' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Circulating Supply') > 0 THEN cells[list_position(header, 'Circulating Supply')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e6 WHEN 'B' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Circulating Supply') > 0 THEN cells[list_position(header, 'Circulating Supply')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e9 WHEN 'T' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Circulating Supply') > 0 THEN cells[list_position(header, 'Circulating Supply')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) * 1e12 WHEN '%' THEN CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Circulating Supply') > 0 THEN cells[list_position(header, 'Circulating Supply')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) / 100.0 ELSE CAST(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Circulating Supply') > 0 THEN cells[list_position(header, 'Circulating Supply')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))([kMBT]?)$', 1) AS DOUBLE) END END AS supply
    FROM d)
SELECT * FROM market
