-- Coins with steps other than one day between consecutive rows.
WITH s AS (
  SELECT coin_id, coalesce(datediff('day', lag(date) OVER (PARTITION BY coin_id ORDER BY date), date), 1) AS delta_days
  FROM coin_prices
)
SELECT coin_id, count(*) AS n_gaps, CAST(sum(delta_days) AS BIGINT) AS gap_span_days,
       CAST(sum(delta_days - 1) AS BIGINT) AS missing_days
FROM s WHERE delta_days <> 1 GROUP BY coin_id
