-- Per landing day: rows, distinct writes, accepted, rejected, late writes and coins.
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
rows_all AS (SELECT s.*, c.reason FROM coin_snapshots s JOIN (SELECT DISTINCT ingest_seq, reason FROM classified) c USING (ingest_seq))
SELECT CAST(landed_at AS DATE) AS landed_day, count(*) AS n_rows, count(DISTINCT ingest_seq) AS n_writes,
  count(DISTINCT ingest_seq) FILTER (WHERE reason = 'accepted') AS n_accepted,
  count(DISTINCT ingest_seq) FILTER (WHERE reason <> 'accepted') AS n_rejected,
  count(DISTINCT ingest_seq) FILTER (WHERE datediff('day', snap_date, CAST(landed_at AS DATE)) > 1) AS n_late,
  count(DISTINCT coin_id) AS n_coins
FROM rows_all GROUP BY 1
