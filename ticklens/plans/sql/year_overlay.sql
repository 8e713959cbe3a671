-- Zero-based row position of each row within its coin's calendar year.
SELECT coin_id, CAST(year(date) AS INTEGER) AS year,
       CAST(row_number() OVER (PARTITION BY coin_id, year(date) ORDER BY date) - 1 AS INTEGER) AS position,
       date, CASE WHEN isnan(usd_price) THEN NULL ELSE usd_price END AS usd_price
FROM coin_prices
