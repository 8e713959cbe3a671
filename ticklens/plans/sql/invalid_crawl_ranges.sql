-- Crawl commands that give no requests because they are malformed, with the first failing reason.
SELECT range_id, coin_id, start_date, end_date,
       CASE WHEN coin_id IS NULL OR coin_id = '' THEN 'empty_coin'
            WHEN NOT regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 OR try_strptime(start_date, '%Y-%m-%d') IS NULL THEN 'bad_start_date'
            ELSE 'bad_end_date' END AS problem
FROM crawl_ranges
WHERE coin_id IS NULL OR coin_id = ''
   OR NOT regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(start_date, '%Y-%m-%d') IS NULL
   OR (end_date IS NOT NULL AND (NOT regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 OR try_strptime(end_date, '%Y-%m-%d') IS NULL))
