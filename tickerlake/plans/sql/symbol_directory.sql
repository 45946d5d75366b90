-- Symbols of pipe-delimited exchange directories without header and footer.
WITH l AS (
    SELECT payload_id, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM payloads WHERE kind = 'directory'),
x AS (SELECT payload_id, i AS line_no, rtrim(lines[i], chr(13)) AS line
      FROM l, LATERAL range(1, len(l.lines) + 1) g(i)),
y AS (SELECT *, min(line_no) OVER (PARTITION BY payload_id) AS first_line FROM x WHERE line <> '')
SELECT payload_id, CAST(line_no AS INTEGER) AS line_no, split_part(line, '|', 1) AS symbol,
       nullif(split_part(line, '|', 2), '') AS security_name,
       coalesce(split_part(line, '|', 7) = 'Y', false) AS etf
FROM y WHERE line_no <> first_line AND NOT starts_with(line, 'File Creation Time')
