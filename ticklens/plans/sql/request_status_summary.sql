-- Per coin: requests, answerable ones and reasons, serving each coin's newest ARIMA(30,1,30) model.
WITH req AS (SELECT DISTINCT request_id, coin_id, target_date FROM forecast_requests),
served AS (
  SELECT coin_id, last_date FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY fit_ts DESC, run_id DESC) AS rn
    FROM model_fits WHERE status <> 'failed'
  ) WHERE rn = 1 AND model_name = coin_id || '_ARIMA_30.1.30_0.0.0.0'
),
st AS (
  SELECT r.*, s.last_date,
         CASE WHEN s.coin_id IS NULL THEN 'no_model'
              WHEN r.target_date <= s.last_date THEN 'target_not_after_history' ELSE 'ok' END AS status
  FROM req r LEFT JOIN served s ON r.coin_id = s.coin_id
)
SELECT coin_id, count(*) AS n_requests, count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'no_model') AS n_no_model,
       count(*) FILTER (WHERE status = 'target_not_after_history') AS n_past_target,
       CAST(max(datediff('day', last_date, target_date)) FILTER (WHERE status = 'ok') AS INTEGER) AS max_horizon
FROM st GROUP BY coin_id
