-- Calls and puts of every options page, columns matched by header.
WITH t AS (
    SELECT payload_id, kind, symbol,
           regexp_extract_all(body, '(?s)<table\b[^>]*>.*?</table>') AS tables
    FROM payloads WHERE kind = 'options_page'),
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
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS header FROM rows WHERE table_pos <= 1),
d AS (SELECT * FROM h WHERE NOT is_header AND header IS NOT NULL)
SELECT payload_id, symbol, CASE WHEN table_pos = 0 THEN 'call' ELSE 'put' END AS side,
       CASE WHEN list_position(header, 'Contract Name') > 0 THEN cells[list_position(header, 'Contract Name')] END AS contract_symbol, CASE WHEN list_position(header, 'Last Trade Date') > 0 THEN cells[list_position(header, 'Last Trade Date')] END AS last_trade_text,
       CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, 'Strike') > 0 THEN cells[list_position(header, 'Strike')] END), ',', ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(replace(trim(CASE WHEN list_position(header, 'Strike') > 0 THEN cells[list_position(header, 'Strike')] END), ',', '') AS DOUBLE) END AS strike, CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, 'Last Price') > 0 THEN cells[list_position(header, 'Last Price')] END), ',', ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(replace(trim(CASE WHEN list_position(header, 'Last Price') > 0 THEN cells[list_position(header, 'Last Price')] END), ',', '') AS DOUBLE) END AS last_price,
       CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, 'Bid') > 0 THEN cells[list_position(header, 'Bid')] END), ',', ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(replace(trim(CASE WHEN list_position(header, 'Bid') > 0 THEN cells[list_position(header, 'Bid')] END), ',', '') AS DOUBLE) END AS bid, CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, 'Ask') > 0 THEN cells[list_position(header, 'Ask')] END), ',', ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(replace(trim(CASE WHEN list_position(header, 'Ask') > 0 THEN cells[list_position(header, 'Ask')] END), ',', '') AS DOUBLE) END AS ask, CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, 'Change') > 0 THEN cells[list_position(header, 'Change')] END), ',', ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(replace(trim(CASE WHEN list_position(header, 'Change') > 0 THEN cells[list_position(header, 'Change')] END), ',', '') AS DOUBLE) END AS change,
       CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, '% Change') > 0 THEN cells[list_position(header, '% Change')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))%$') THEN CAST(regexp_replace(regexp_extract(replace(trim(CASE WHEN list_position(header, '% Change') > 0 THEN cells[list_position(header, '% Change')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))%$', 1), '^\+', '') AS DOUBLE) / 100.0 END AS pct_change, CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, 'Volume') > 0 THEN cells[list_position(header, 'Volume')] END), ',', ''), '^[+-]?[0-9]{1,18}$') THEN CAST(replace(trim(CASE WHEN list_position(header, 'Volume') > 0 THEN cells[list_position(header, 'Volume')] END), ',', '') AS BIGINT) END AS volume,
       CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, 'Open Interest') > 0 THEN cells[list_position(header, 'Open Interest')] END), ',', ''), '^[+-]?[0-9]{1,18}$') THEN CAST(replace(trim(CASE WHEN list_position(header, 'Open Interest') > 0 THEN cells[list_position(header, 'Open Interest')] END), ',', '') AS BIGINT) END AS open_interest, CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(header, 'Implied Volatility') > 0 THEN cells[list_position(header, 'Implied Volatility')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))%$') THEN CAST(regexp_replace(regexp_extract(replace(trim(CASE WHEN list_position(header, 'Implied Volatility') > 0 THEN cells[list_position(header, 'Implied Volatility')] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))%$', 1), '^\+', '') AS DOUBLE) / 100.0 END AS implied_volatility
FROM d
