-- One request per coin and day of each valid crawl range, both ends included.
WITH v AS (
  SELECT range_id, coin_id,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN end_date IS NULL THEN NULL
              WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e,
         end_date IS NULL AS open_end
  FROM crawl_ranges
), ok AS (
  SELECT range_id, coin_id, s, CASE WHEN open_end THEN s ELSE e END AS e FROM v
  WHERE coin_id <> '' AND s IS NOT NULL AND (open_end OR e IS NOT NULL)
), d AS (
  SELECT range_id, coin_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM ok WHERE e >= s
)
SELECT range_id, coin_id, date, strftime(date, '%d-%m-%Y') AS url_date,
       replace(replace('https://market.example/coins/{coin}/history?date={date}', '{coin}', coin_id), '{date}', strftime(date, '%d-%m-%Y')) AS url
FROM d
