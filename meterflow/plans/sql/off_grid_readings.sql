WITH {parsed}
SELECT source_file, account_id, count(*) AS n_valid,
       count(*) FILTER (WHERE minute(ts) % 15 <> 0 OR second(ts) <> 0) AS n_off_grid
FROM valid GROUP BY ALL HAVING n_off_grid > 0
