-- Analyst tables in long form, named by their first header cell.
WITH t AS (
    SELECT payload_id, kind, symbol,
           regexp_extract_all(body, '(?s)<table\b[^>]*>.*?</table>') AS tables
    FROM payloads WHERE kind = 'analysts_page'),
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
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS header FROM rows),
d AS (SELECT *, CAST(row_number() OVER (PARTITION BY payload_id, table_pos ORDER BY row_pos) - 1 AS INTEGER) AS rp
      FROM h WHERE NOT is_header AND header IS NOT NULL),
x AS (SELECT * FROM d, LATERAL range(2, len(d.cells) + 1) g(c))
SELECT payload_id, symbol, header[1] AS table_name, rp AS row_pos, CAST(c - 1 AS INTEGER) AS col,
       cells[1] AS attribute, header[c] AS period, cells[c] AS value_text, CASE WHEN regexp_matches(replace(trim(cells[c]), ',', ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(replace(trim(cells[c]), ',', '') AS DOUBLE) END AS value_num
FROM x
