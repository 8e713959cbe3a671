-- Held-out rows of a random-walk fit: every forecast is the last observed training price; bounds widen with the root of the steps since then.
-- sigma2 is the mean of increment^2 / gap over consecutive observed training prices (a gap of g rows has
-- variance g * sigma2). The fit needs three prices.
WITH p AS (
  SELECT coin_id, date, CASE WHEN isnan(usd_price) THEN NULL ELSE usd_price END AS y,
         row_number() OVER (PARTITION BY coin_id ORDER BY date) AS pos,
         count(*) OVER (PARTITION BY coin_id) AS n FROM coin_prices
), s AS (SELECT *, n - CAST(floor(CAST(n AS DOUBLE) * 0.2) AS BIGINT) AS n_train FROM p),
train AS (
  SELECT coin_id, y, pos, n_train FROM s WHERE pos <= n_train
),
observed AS (
  SELECT coin_id, y, pos,
         lag(y) OVER (PARTITION BY coin_id ORDER BY pos) AS prev_y,
         lag(pos) OVER (PARTITION BY coin_id ORDER BY pos) AS prev_pos
  FROM train WHERE y IS NOT NULL
),
spread AS (
  SELECT coin_id, avg((y - prev_y) * (y - prev_y) / (pos - prev_pos)) AS sigma2 FROM observed GROUP BY coin_id
),
fit AS (
  SELECT t.coin_id, count(t.y) AS prices,
         arg_max(t.y, t.pos) FILTER (WHERE t.y IS NOT NULL) AS last_y,
         max(t.pos) FILTER (WHERE t.y IS NOT NULL) AS last_pos
  FROM train t GROUP BY t.coin_id
),
usable AS (
  SELECT f.coin_id,
         CASE WHEN f.prices >= 3 THEN f.last_y END AS f,
         CASE WHEN f.prices >= 3 THEN sp.sigma2 END AS sigma2,
         f.last_pos
  FROM fit f LEFT JOIN spread sp USING (coin_id)
)
SELECT s.coin_id, s.date, CAST(s.pos - s.n_train AS INTEGER) AS step, 'test' AS split, s.y AS actual,
       u.f AS forecast,
       u.f - 1.959963984540054 * sqrt(u.sigma2 * (s.pos - u.last_pos)) AS lower,
       u.f + 1.959963984540054 * sqrt(u.sigma2 * (s.pos - u.last_pos)) AS upper
FROM s JOIN usable u USING (coin_id)
WHERE s.pos > s.n_train
