-- Per coin: days with a price change and a market change, slope on the market's change, and correlation with it.
WITH p AS (
  SELECT coin_id, date, CASE WHEN isnan(usd_price) THEN NULL ELSE usd_price END AS price,
         CASE WHEN json_type(CASE WHEN json_valid(full_response) THEN full_response END, '$.market_data.market_cap.usd')
                   IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(CASE WHEN json_valid(full_response) THEN full_response END, '$.market_data.market_cap.usd') AS DOUBLE) END AS cap
  FROM coin_prices
), pairs AS (
  SELECT a.coin_id, a.date, a.price, b.price AS price_before, a.cap, b.cap AS cap_before
  FROM p a JOIN p b ON a.coin_id = b.coin_id AND b.date = a.date - 1
), market AS (
  SELECT date, sum(cap) / sum(cap_before) - 1 AS m FROM pairs WHERE cap > 0 AND cap_before > 0 GROUP BY date
), both_changes AS (
  SELECT coin_id, price / price_before - 1 AS c, m FROM pairs JOIN market USING (date) WHERE price > 0 AND price_before > 0
)
SELECT coin_id, count(*) AS n_days,
       CASE WHEN max(m) - min(m) > 1e-12 THEN covar_pop(c, m) / var_pop(m) END AS beta,
       CASE WHEN max(m) - min(m) > 1e-12 AND max(c) - min(c) > 1e-12 THEN corr(c, m) END AS correlation
FROM both_changes GROUP BY coin_id
