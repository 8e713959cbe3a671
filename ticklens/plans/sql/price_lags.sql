-- Four previous prices of each coin's series, rows counted; NaN reads as NULL.
WITH p AS (
  SELECT coin_id, date, CASE WHEN isnan(usd_price) THEN NULL ELSE usd_price END AS usd_price FROM coin_prices
)
SELECT coin_id, date, usd_price,
       lag(usd_price, 1) OVER w AS lag1, lag(usd_price, 2) OVER w AS lag2,
       lag(usd_price, 3) OVER w AS lag3, lag(usd_price, 4) OVER w AS lag4
FROM p WINDOW w AS (PARTITION BY coin_id ORDER BY date)
