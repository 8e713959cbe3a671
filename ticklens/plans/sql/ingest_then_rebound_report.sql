-- Rebound report over the price table after the landed snapshots are merged in.
WITH classified AS (
  SELECT ingest_seq, coin_id, snap_date, landed_at, body,
    CASE WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty'
         WHEN jb IS NULL OR json_type(jb) <> 'OBJECT' THEN 'bad_json'
         WHEN json_type(jb, '$.market_data.current_price.usd') IS NULL THEN 'no_price'
         WHEN json_type(jb, '$.market_data.current_price.usd') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'accepted'
         ELSE 'bad_price' END AS reason,
    CASE WHEN json_type(jb, '$.market_data.current_price.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract(jb, '$.market_data.current_price.usd') AS DOUBLE) END AS price
  FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS jb FROM coin_snapshots)
),
accepted AS (SELECT * FROM classified WHERE reason = 'accepted'),
all_writes AS (
  SELECT coin_id, date, CASE WHEN isnan(usd_price) THEN NULL ELSE usd_price END AS usd_price, full_response, ingest_seq
  FROM coin_prices
  UNION ALL
  SELECT coin_id, snap_date, price, body, ingest_seq FROM accepted
),
upserted AS (
  SELECT coin_id, date, usd_price, full_response, ingest_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id, date ORDER BY ingest_seq DESC) AS rn FROM all_writes
  ) WHERE rn = 1
),
l AS (
  SELECT coin_id, usd_price,
         lag(usd_price, 1) OVER w AS lag1, lag(usd_price, 2) OVER w AS lag2,
         lag(usd_price, 3) OVER w AS lag3, lag(usd_price, 4) OVER w AS lag4
  FROM upserted WINDOW w AS (PARTITION BY coin_id ORDER BY date)
), a AS (
  SELECT coin_id, avg(usd_price - lag1) AS avg_uptake_price
  FROM l WHERE usd_price > lag1 AND lag1 < lag2 AND lag2 < lag3 AND lag3 < lag4 GROUP BY coin_id
), c AS (
  SELECT coin_id,
         CASE WHEN json_type(CASE WHEN json_valid(full_response) THEN full_response END, '$.market_data.market_cap.usd')
                   IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(CASE WHEN json_valid(full_response) THEN full_response END, '$.market_data.market_cap.usd') AS DOUBLE) END AS current_market_cap
  FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY date DESC) AS rk FROM upserted) WHERE rk = 1
)
SELECT a.coin_id, a.avg_uptake_price, c.current_market_cap FROM a JOIN c ON a.coin_id = c.coin_id
