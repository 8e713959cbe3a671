-- Each coin's last price date against its newest usable model of any orders.
WITH last AS (SELECT coin_id, max(date) AS last_price_date FROM coin_prices GROUP BY coin_id),
newest AS (
  SELECT coin_id, run_id, last_date AS model_last_date FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY fit_ts DESC, run_id DESC) AS rn
    FROM model_fits WHERE status <> 'failed'
  ) WHERE rn = 1
)
SELECT l.coin_id, l.last_price_date, n.run_id, n.model_last_date,
       CASE WHEN n.run_id IS NULL THEN 'no_model'
            WHEN n.model_last_date IS NULL OR n.model_last_date < l.last_price_date THEN 'behind'
            ELSE 'current' END AS status
FROM last l LEFT JOIN newest n ON l.coin_id = n.coin_id
