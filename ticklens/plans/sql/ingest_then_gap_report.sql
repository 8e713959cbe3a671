-- Gap report over the price table after the landed snapshots are merged in.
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
s AS (SELECT coin_id, coalesce(datediff('day', lag(date) OVER (PARTITION BY coin_id ORDER BY date), date), 1) AS delta_days FROM upserted)
SELECT coin_id, count(*) AS n_gaps, CAST(sum(delta_days) AS BIGINT) AS gap_span_days, CAST(sum(delta_days - 1) AS BIGINT) AS missing_days
FROM s WHERE delta_days <> 1 GROUP BY coin_id
