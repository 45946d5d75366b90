-- What each fund or institution owns across all companies, from the newest holders pages.
WITH t AS (
    SELECT payload_id, kind, symbol,
           regexp_extract_all(body, '(?s)<table\b[^>]*>.*?</table>') AS tables
    FROM payloads WHERE kind = 'holders_page'),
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
d AS (SELECT *, CAST(row_number() OVER (PARTITION BY payload_id, table_pos ORDER BY row_pos) - 1 AS INTEGER) AS pos
      FROM h WHERE NOT is_header),
holders AS (
SELECT payload_id, symbol,
       CASE table_pos WHEN 0 THEN 'major' WHEN 1 THEN 'institutional' WHEN 2 THEN 'fund' ELSE 'other' END
           AS holder_kind, pos,
       CASE WHEN table_pos = 0 THEN cells[2] ELSE CASE WHEN list_position(coalesce(header, []), 'Holder') > 0 THEN cells[list_position(header, 'Holder')] ELSE cells[1] END END AS holder,
       CASE WHEN table_pos > 0 THEN CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(coalesce(header, []), 'Shares') > 0 THEN cells[list_position(header, 'Shares')] ELSE cells[2] END), ',', ''), '^[+-]?[0-9]{1,18}$') THEN CAST(replace(trim(CASE WHEN list_position(coalesce(header, []), 'Shares') > 0 THEN cells[list_position(header, 'Shares')] ELSE cells[2] END), ',', '') AS BIGINT) END END AS shares,
       CASE WHEN table_pos > 0 THEN CAST(try_strptime(trim(CASE WHEN list_position(coalesce(header, []), 'Date Reported') > 0 THEN cells[list_position(header, 'Date Reported')] ELSE cells[3] END), '%b %d, %Y') AS DATE) END
           AS date_reported,
       CASE WHEN table_pos = 0 THEN CASE WHEN regexp_matches(replace(trim(cells[1]), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))%$') THEN CAST(regexp_replace(regexp_extract(replace(trim(cells[1]), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))%$', 1), '^\+', '') AS DOUBLE) / 100.0 END ELSE CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(coalesce(header, []), '% Out') > 0 THEN cells[list_position(header, '% Out')] ELSE cells[4] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))%$') THEN CAST(regexp_replace(regexp_extract(replace(trim(CASE WHEN list_position(coalesce(header, []), '% Out') > 0 THEN cells[list_position(header, '% Out')] ELSE cells[4] END), ',', ''), '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))%$', 1), '^\+', '') AS DOUBLE) / 100.0 END END AS pct_out,
       CASE WHEN table_pos > 0 THEN CASE WHEN regexp_matches(replace(trim(CASE WHEN list_position(coalesce(header, []), 'Value') > 0 THEN cells[list_position(header, 'Value')] ELSE cells[5] END), ',', ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(replace(trim(CASE WHEN list_position(coalesce(header, []), 'Value') > 0 THEN cells[list_position(header, 'Value')] ELSE cells[5] END), ',', '') AS DOUBLE) END END AS value
FROM d),
pages AS (SELECT payload_id FROM payloads WHERE kind = 'holders_page' AND symbol IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) = 1),
held AS (
    SELECT upper(trim(holder)) AS holder, symbol, shares, value, pct_out, date_reported
    FROM holders SEMI JOIN pages USING (payload_id)
    WHERE holder_kind <> 'major' AND trim(holder) <> ''
    QUALIFY row_number() OVER (PARTITION BY upper(trim(holder)), symbol ORDER BY date_reported DESC NULLS LAST,
                               value DESC NULLS LAST, shares DESC NULLS LAST, pct_out DESC NULLS LAST) = 1)
SELECT *, value / nullif(sum(value) OVER (PARTITION BY holder), 0) AS weight,
       CASE WHEN value IS NOT NULL THEN rank() OVER (PARTITION BY holder ORDER BY value DESC NULLS LAST) END AS value_rank,
       count(*) OVER (PARTITION BY holder) AS n_holdings
FROM held
