-- Data-quality summary per symbol and interval.
WITH s AS (
    SELECT symbol, interval, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
           count(DISTINCT ts) AS n_bars,
           count(*) FILTER (WHERE fetched_at > ts + INTERVAL 1 DAY) AS n_late,
           count(*) FILTER (WHERE open IS NULL OR isnan(open) OR high IS NULL OR isnan(high)
                            OR low IS NULL OR isnan(low) OR close IS NULL OR isnan(close)) AS n_bad_price,
           count(*) FILTER (WHERE volume IS NULL) AS n_null_volume,
           count(DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE))
               FILTER (WHERE isodow(CAST(ts AT TIME ZONE 'UTC' AS DATE)) <= 5) AS bar_weekdays
    FROM bar_feed GROUP BY 1, 2)
SELECT symbol, interval, first_ts, last_ts, n_rows, n_bars, n_rows - n_bars AS n_repeated,
       n_late, n_bad_price, n_null_volume,
       CASE WHEN interval = '1d' THEN
           (SELECT count(*) FROM range(CAST(first_ts AT TIME ZONE 'UTC' AS DATE),
                                       CAST(last_ts AT TIME ZONE 'UTC' AS DATE) + 1,
                                       INTERVAL 1 DAY) t(d)
            WHERE isodow(d) <= 5) - bar_weekdays END AS missing_weekdays
FROM s
