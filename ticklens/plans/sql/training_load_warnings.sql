-- Gap and staleness warnings of the training history as of 2025-01-01.
WITH steps AS (
  SELECT coin_id, date, date_diff('day', lag(date) OVER (PARTITION BY coin_id ORDER BY date), date) AS step FROM coin_prices
), found AS (
  SELECT coin_id, sum(step) FILTER (WHERE step <> 1) AS missing, max(date) AS latest_date FROM steps GROUP BY coin_id
)
SELECT coin_id, 'gap' AS warning, CAST(missing AS BIGINT) AS missing_points, latest_date FROM found WHERE missing IS NOT NULL
UNION ALL
SELECT coin_id, 'outdated', NULL, latest_date FROM found WHERE latest_date < DATE '2024-12-31'
