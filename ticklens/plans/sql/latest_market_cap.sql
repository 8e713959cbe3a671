-- Market cap on each coin's newest row; NULL unless the value there is a JSON number.
WITH r AS (
  SELECT coin_id, date, full_response, rank() OVER (PARTITION BY coin_id ORDER BY date DESC) AS rk FROM coin_prices
)
SELECT coin_id, date,
       CASE WHEN json_type(CASE WHEN json_valid(full_response) THEN full_response END, '$.market_data.market_cap.usd')
                 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(json_extract(CASE WHEN json_valid(full_response) THEN full_response END, '$.market_data.market_cap.usd') AS DOUBLE) END AS current_market_cap
FROM r WHERE rk = 1
