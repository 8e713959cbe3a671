-- Mean dollar rise over each coin's rebound events.
WITH p AS (
  SELECT coin_id, date, CASE WHEN isnan(usd_price) THEN NULL ELSE usd_price END AS usd_price FROM coin_prices
), l AS (
  SELECT coin_id, usd_price,
         lag(usd_price, 1) OVER w AS lag1, lag(usd_price, 2) OVER w AS lag2,
         lag(usd_price, 3) OVER w AS lag3, lag(usd_price, 4) OVER w AS lag4
  FROM p WINDOW w AS (PARTITION BY coin_id ORDER BY date)
)
SELECT coin_id, avg(usd_price - lag1) AS avg_uptake_price
FROM l WHERE usd_price > lag1 AND lag1 < lag2 AND lag2 < lag3 AND lag3 < lag4
GROUP BY coin_id
