-- Flagship: mean rise after three falls per coin, joined with the newest row's market cap.
WITH p AS (
  SELECT coin_id, date, CASE WHEN isnan(usd_price) THEN NULL ELSE usd_price END AS usd_price, full_response
  FROM coin_prices
), l AS (
  SELECT coin_id, usd_price,
         lag(usd_price, 1) OVER w AS lag1, lag(usd_price, 2) OVER w AS lag2,
         lag(usd_price, 3) OVER w AS lag3, lag(usd_price, 4) OVER w AS lag4
  FROM p WINDOW w AS (PARTITION BY coin_id ORDER BY date)
), a AS (
  SELECT coin_id, avg(usd_price - lag1) AS avg_uptake_price
  FROM l WHERE usd_price > lag1 AND lag1 < lag2 AND lag2 < lag3 AND lag3 < lag4 GROUP BY coin_id
), c AS (
  SELECT coin_id,
         CASE WHEN json_type(CASE WHEN json_valid(full_response) THEN full_response END, '$.market_data.market_cap.usd')
                   IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(CASE WHEN json_valid(full_response) THEN full_response END, '$.market_data.market_cap.usd') AS DOUBLE) END AS current_market_cap
  FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY date DESC) AS rk FROM p) WHERE rk = 1
)
SELECT a.coin_id, a.avg_uptake_price, c.current_market_cap FROM a JOIN c ON a.coin_id = c.coin_id
