-- Coins whose newest row is before yesterday, as of the day after the table's newest date.
WITH ref_day AS (SELECT max(date) + INTERVAL 1 DAY AS d FROM coin_prices),
last AS (SELECT coin_id, max(date) AS last_date FROM coin_prices GROUP BY coin_id)
SELECT coin_id, last_date, CAST(datediff('day', last_date, CAST((SELECT d FROM ref_day) AS DATE)) AS INTEGER) AS days_behind
FROM last WHERE last_date < CAST((SELECT d FROM ref_day) AS DATE) - INTERVAL 1 DAY
