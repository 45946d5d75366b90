-- Calls and puts with fourteen fixed fields from every options response.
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
    FROM contracts)
SELECT * FROM chain
