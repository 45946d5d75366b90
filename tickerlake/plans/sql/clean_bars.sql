-- Feed rows without a missing price; NULL volume as 0, NaN adjusted close as NULL.
SELECT symbol, interval, ts, open, high, low, close,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       coalesce(volume, 0) AS volume, fetched_at, source
FROM bar_feed
WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
