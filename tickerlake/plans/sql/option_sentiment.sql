-- Put/call ratios and the price at which all options pay least, per symbol and expiry.
WITH o AS (
    SELECT payload_id, symbol, json_extract(body, '$.optionChain.result[0].options[0]') AS o
    FROM payloads WHERE kind = 'options' AND json_valid(body)),
side AS (
    SELECT payload_id, symbol, o, 'call' AS side, CAST(json_extract(o, '$.calls') AS JSON[]) AS cs
    FROM o WHERE o IS NOT NULL
    UNION ALL
    SELECT payload_id, symbol, o, 'put', CAST(json_extract(o, '$.puts') AS JSON[]) FROM o WHERE o IS NOT NULL),
contracts AS (
    SELECT payload_id, symbol,
           CAST(to_timestamp(CAST(CAST(json_extract(o, '$.expirationDate') AS DOUBLE) AS BIGINT))
                AT TIME ZONE 'UTC' AS DATE) AS expiration,
           side, x FROM (SELECT *, unnest(cs) AS x FROM side)),
chain AS (
    SELECT payload_id, symbol, expiration, side,
           json_extract_string(x, '$.contractSymbol') AS contract_symbol,
           to_timestamp(CAST(CAST(json_extract(x, '$.lastTradeDate') AS DOUBLE) AS BIGINT)) AS last_trade,
           CAST(json_extract(x, '$.strike') AS DOUBLE) AS strike,
           CAST(json_extract(x, '$.lastPrice') AS DOUBLE) AS last_price,
           CAST(json_extract(x, '$.bid') AS DOUBLE) AS bid, CAST(json_extract(x, '$.ask') AS DOUBLE) AS ask,
           CAST(json_extract(x, '$.change') AS DOUBLE) AS change,
           CAST(json_extract(x, '$.percentChange') AS DOUBLE) AS percent_change,
           CAST(CAST(json_extract(x, '$.volume') AS DOUBLE) AS BIGINT) AS volume,
           CAST(CAST(json_extract(x, '$.openInterest') AS DOUBLE) AS BIGINT) AS open_interest,
           CAST(json_extract(x, '$.impliedVolatility') AS DOUBLE) AS implied_volatility,
           CAST(json_extract(x, '$.inTheMoney') AS BOOLEAN) AS in_the_money,
           json_extract_string(x, '$.contractSize') AS contract_size,
           json_extract_string(x, '$.currency') AS currency
    FROM contracts),
known AS (SELECT c.symbol, expiration, side, strike, coalesce(volume, 0) AS volume, coalesce(open_interest, 0) AS oi,
                 rank() OVER (PARTITION BY c.symbol, expiration ORDER BY p.fetched_at DESC, payload_id DESC) AS age
          FROM chain c JOIN payloads p USING (payload_id)
          WHERE c.symbol IS NOT NULL AND expiration IS NOT NULL AND strike IS NOT NULL),
newest AS (SELECT * FROM known WHERE age = 1),
payouts AS (
    SELECT p.symbol, p.expiration, p.strike,
           sum(n.oi * greatest(CASE n.side WHEN 'call' THEN p.strike - n.strike ELSE n.strike - p.strike END, 0)) AS payout
    FROM (SELECT DISTINCT symbol, expiration, strike FROM newest) p JOIN newest n USING (symbol, expiration)
    GROUP BY ALL HAVING sum(n.oi) > 0),
least AS (SELECT symbol, expiration, min(payout) AS min_payout FROM payouts GROUP BY ALL),
pain AS (SELECT symbol, expiration, min_payout, min(strike) AS max_pain FROM payouts JOIN least USING (symbol, expiration)
         WHERE payout <= min_payout * (1 + 1e-9) GROUP BY ALL),
totals AS (
    SELECT symbol, expiration, count(*) FILTER (side = 'call') AS n_calls, count(*) FILTER (side = 'put') AS n_puts,
           coalesce(sum(volume) FILTER (side = 'put'), 0) / nullif(sum(volume) FILTER (side = 'call'), 0) AS volume_ratio,
           coalesce(sum(oi) FILTER (side = 'put'), 0) / nullif(sum(oi) FILTER (side = 'call'), 0) AS interest_ratio
    FROM newest GROUP BY ALL)
SELECT * FROM totals LEFT JOIN pain USING (symbol, expiration)
