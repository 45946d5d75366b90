-- For each daily-bar date, the weekday 101 weekdays earlier (weekends roll forward first).
WITH d AS (SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS trade_date FROM bar_feed
           WHERE interval = '1d'),
r AS (SELECT trade_date,
             CASE isodow(trade_date) WHEN 6 THEN trade_date + 2 WHEN 7 THEN trade_date + 1
                  ELSE trade_date END AS rolled FROM d),
c AS (SELECT trade_date, rolled - 7 * (101 // 5) AS cand, 101 % 5 AS rem FROM r)
SELECT trade_date,
       CASE WHEN isodow(cand) - rem >= 1 THEN cand - rem ELSE cand - rem - 2 END AS start_date,
       101 AS weekdays_between
FROM c
