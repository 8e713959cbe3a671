-- Last int(n * 0.2) rows of each coin are test rows, numbered from 1.
WITH p AS (
  SELECT coin_id, date, CASE WHEN isnan(usd_price) THEN NULL ELSE usd_price END AS usd_price,
         row_number() OVER (PARTITION BY coin_id ORDER BY date) AS pos,
         count(*) OVER (PARTITION BY coin_id) AS n FROM coin_prices
), t AS (SELECT *, CAST(floor(CAST(n AS DOUBLE) * 0.2) AS BIGINT) AS test_size FROM p)
SELECT coin_id, date, usd_price,
       CASE WHEN pos > n - test_size THEN 'test' ELSE 'train' END AS split,
       CASE WHEN pos > n - test_size THEN CAST(pos - (n - test_size) AS INTEGER) END AS step
FROM t
