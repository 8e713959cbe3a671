-- Mean non-null price per coin and unpadded calendar month.
SELECT coin_id, CAST(year(date) AS VARCHAR) || '-' || CAST(month(date) AS VARCHAR) AS year_month,
       avg(CASE WHEN isnan(usd_price) THEN NULL ELSE usd_price END) AS usd_price_avg
FROM coin_prices GROUP BY ALL
