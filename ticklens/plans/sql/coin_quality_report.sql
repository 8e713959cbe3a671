-- One data-quality row per coin, staleness as of the day after the table's newest date.
WITH ref_day AS (SELECT CAST(max(date) + INTERVAL 1 DAY AS DATE) AS d FROM coin_prices),
s AS (
  SELECT coin_id, date, lag(date) OVER (PARTITION BY coin_id ORDER BY date) AS prev,
         usd_price, full_response FROM coin_prices
)
SELECT coin_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
       count(*) FILTER (WHERE usd_price IS NULL OR isnan(usd_price)) AS null_prices,
       count(*) FILTER (WHERE full_response IS NULL) AS missing_body,
       CAST(coalesce(sum(datediff('day', prev, date) - 1), 0) AS BIGINT) AS missing_days,
       max(date) < (SELECT d FROM ref_day) - INTERVAL 1 DAY AS is_stale
FROM s GROUP BY coin_id
