WITH {parsed}
SELECT source_file, account_id, ts, count(*) AS n_lines, count(DISTINCT kwh) AS n_values,
       min(kwh) AS min_kwh, max(kwh) AS max_kwh
FROM valid GROUP BY ALL HAVING count(*) >= 2
