SELECT 'service_accounts' AS table_name, account_id AS key_value, count(*) AS n_rows
FROM service_accounts WHERE account_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'naics_codes', naics, count(*) FROM naics_codes WHERE naics IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'zip_areas', zip, count(*) FROM zip_areas WHERE zip IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'county_codes', county_name, count(*) FROM county_codes WHERE county_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
