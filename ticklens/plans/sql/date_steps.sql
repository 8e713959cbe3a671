-- Days since the previous row of the same coin; 1 for the first row.
SELECT coin_id, date,
       CAST(coalesce(datediff('day', lag(date) OVER (PARTITION BY coin_id ORDER BY date), date), 1) AS INTEGER) AS delta_days
FROM coin_prices
