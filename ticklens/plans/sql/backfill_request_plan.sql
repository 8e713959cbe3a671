-- Every absent day strictly between consecutive stored dates of a coin.
WITH s AS (SELECT coin_id, date, lag(date) OVER (PARTITION BY coin_id ORDER BY date) AS prev FROM coin_prices),
d AS (
  SELECT coin_id, CAST(unnest(generate_series(prev + INTERVAL 1 DAY, date - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date
  FROM s WHERE datediff('day', prev, date) > 1
)
SELECT coin_id, date, strftime(date, '%d-%m-%Y') AS url_date FROM d
