-- Label/value pairs of every ratios page; first table wins on repeated labels.
WITH t AS (
    SELECT payload_id, kind, symbol,
           regexp_extract_all(body, '(?s)<table\b[^>]*>.*?</table>') AS tables
    FROM payloads WHERE kind = 'ratios_page'),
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
tr AS (SELECT *, dense_rank() OVER (PARTITION BY payload_id ORDER BY table_pos) AS table_rank
       FROM rows WHERE table_class = 'full vertical'),
pairs AS (
    SELECT payload_id, symbol, table_rank, row_pos, 0 AS pair, cells[1] AS attribute, cells[2] AS value_text
    FROM tr WHERE table_rank <= 2
    UNION ALL
    SELECT payload_id, symbol, table_rank, row_pos, 1, cells[3], cells[4] FROM tr WHERE table_rank <= 2),
ratios AS (
    SELECT payload_id, symbol, attribute, value_text, CASE WHEN regexp_matches(replace(trim(value_text), ',', ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(replace(trim(value_text), ',', '') AS DOUBLE) END AS value_num FROM (
        SELECT *, row_number() OVER (PARTITION BY payload_id, attribute
                                     ORDER BY table_rank, row_pos DESC, pair DESC, value_text) AS rn
        FROM pairs WHERE attribute IS NOT NULL AND attribute <> '')
    WHERE rn = 1)
SELECT * FROM ratios
