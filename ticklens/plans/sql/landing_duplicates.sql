-- Coin-days landed more than once: rows, writes, distinct accepted prices, rejected writes.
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
rows_all AS (SELECT s.coin_id, s.snap_date, s.ingest_seq, c.reason, c.price FROM coin_snapshots s JOIN classified c USING (ingest_seq))
SELECT coin_id, snap_date, count(*) AS n_rows, count(DISTINCT ingest_seq) AS n_writes,
  count(DISTINCT price) FILTER (WHERE reason = 'accepted') AS n_prices,
  count(DISTINCT ingest_seq) FILTER (WHERE reason <> 'accepted') AS n_rejected
FROM rows_all GROUP BY 1, 2 HAVING count(*) > 1
