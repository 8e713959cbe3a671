-- Newest usable fit of each model name: greatest fit_ts, then greatest run_id.
SELECT model_name, coin_id, run_id, fit_ts, status, last_date, arima_order, seasonal_order FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY fit_ts DESC, run_id DESC) AS rn
  FROM model_fits WHERE status <> 'failed'
) WHERE rn = 1
