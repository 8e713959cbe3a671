-- Distinct coins with their sorted years, last date and row count.
SELECT coin_id, list_sort(list_distinct(list(CAST(year(date) AS INTEGER)))) AS years,
       max(date) AS last_date, count(*) AS n_rows
FROM coin_prices GROUP BY coin_id
