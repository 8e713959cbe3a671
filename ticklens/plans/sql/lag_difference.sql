-- Lag-k differences for k = 0 .. 6, rows counted, first k rows dropped.
WITH p AS (
  SELECT coin_id, date, CASE WHEN isnan(usd_price) THEN NULL ELSE usd_price END AS x,
         row_number() OVER (PARTITION BY coin_id ORDER BY date) AS pos FROM coin_prices
), k AS (SELECT unnest(range(0, 7)) AS k)
SELECT a.coin_id, a.date, CAST(k.k AS INTEGER) AS k, CASE WHEN k.k = 0 THEN a.x ELSE a.x - b.x END AS value
FROM p a CROSS JOIN k LEFT JOIN p b ON b.coin_id = a.coin_id AND b.pos = a.pos - k.k
WHERE a.pos > k.k
