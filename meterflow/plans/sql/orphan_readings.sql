WITH {parsed}
SELECT account_id, count(*) AS n_lines, count(DISTINCT source_file) AS n_files
FROM valid v WHERE NOT EXISTS (SELECT 1 FROM service_accounts s WHERE s.account_id = v.account_id)
GROUP BY ALL
