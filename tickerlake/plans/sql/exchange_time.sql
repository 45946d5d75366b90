-- Every feed row with its exchange zone, local wall time (intraday) and local date.
WITH zones AS (SELECT upper(trim(symbol)) AS symbol, min(exchange_tz) AS zone FROM listings GROUP BY 1)
SELECT b.symbol, b.interval, b.ts, b.fetched_at, coalesce(z.zone, 'UTC') AS zone,
       CASE WHEN regexp_matches(b.interval, '[mh]$') THEN timezone(coalesce(z.zone, 'UTC'), b.ts) END
           AS local_time,
       CAST(timezone(coalesce(z.zone, 'UTC'), b.ts) AS DATE) AS local_date
FROM bar_feed b LEFT JOIN zones z USING (symbol)
