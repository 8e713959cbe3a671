-- Each coin's newest stored row: day, price (NaN as NULL) and market cap when the body holds a number there.
WITH r AS (
  SELECT coin_id, date, usd_price, full_response, rank() OVER (PARTITION BY coin_id ORDER BY date DESC) AS rk
  FROM coin_prices
)
SELECT coin_id, date, CASE WHEN isnan(usd_price) THEN NULL ELSE usd_price END AS usd_price,
       CASE WHEN json_type(CASE WHEN json_valid(full_response) THEN full_response END, '$.market_data.market_cap.usd')
                 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(json_extract(CASE WHEN json_valid(full_response) THEN full_response END, '$.market_data.market_cap.usd') AS DOUBLE) END AS current_market_cap
FROM r WHERE rk = 1
