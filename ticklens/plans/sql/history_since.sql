-- With no start day every row is kept.
SELECT coin_id, date, CASE WHEN isnan(usd_price) THEN NULL ELSE usd_price END AS usd_price FROM coin_prices
