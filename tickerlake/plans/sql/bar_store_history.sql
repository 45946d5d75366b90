-- Every state of the stored bars when the feed is merged once per UTC date of arrival.
WITH good AS (
    SELECT symbol, interval, ts, open, high, low, close, adj_close, coalesce(volume, 0) AS volume,
           fetched_at, source
    FROM bar_feed
    WHERE NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
      AND NOT low > high AND (volume IS NULL OR volume >= 0)),
merges AS (SELECT d, CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS n
           FROM (SELECT DISTINCT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS d FROM bar_feed)),
states AS (
    SELECT good.*, d AS merged_on, n AS version_from
    FROM good JOIN merges ON d = CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)
    QUALIFY row_number() OVER (PARTITION BY symbol, interval, ts, d ORDER BY fetched_at DESC, source DESC, open DESC, high DESC, low DESC,
        close DESC, adj_close DESC NULLS LAST, volume DESC) = 1)
SELECT *, lead(version_from) OVER (PARTITION BY symbol, interval, ts ORDER BY version_from) AS version_to FROM states
