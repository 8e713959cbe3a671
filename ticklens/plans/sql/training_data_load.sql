-- With no start day every row is kept, body included.
SELECT coin_id, date, CASE WHEN isnan(usd_price) THEN NULL ELSE usd_price END AS usd_price, full_response
FROM coin_prices
