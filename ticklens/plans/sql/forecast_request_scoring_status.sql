-- Status part of request scoring for the served orders (1,1,1): one row per distinct request.
WITH req AS (SELECT DISTINCT request_id, coin_id, target_date FROM forecast_requests),
served AS (
  SELECT coin_id, last_date FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY fit_ts DESC, run_id DESC) AS rn
    FROM model_fits WHERE status <> 'failed'
  ) WHERE rn = 1 AND model_name = coin_id || '_ARIMA_1.1.1_0.0.0.0'
)
SELECT r.request_id, r.coin_id, r.target_date,
       CASE WHEN s.coin_id IS NULL THEN 'no_model'
            WHEN r.target_date <= s.last_date THEN 'target_not_after_history' ELSE 'ok' END AS status,
       CASE WHEN s.coin_id IS NOT NULL AND r.target_date > s.last_date THEN datediff('day', s.last_date, r.target_date) END AS n_days
FROM req r LEFT JOIN served s ON r.coin_id = s.coin_id
