WITH {monthly}, {enriched}, {usage},
mended AS (
    SELECT account_id AS customer_id,
           CASE WHEN length(trim(account_id)) BETWEEN 1 AND 9 THEN lpad(trim(account_id), 10, '0')
                ELSE nullif(trim(account_id), '') END AS account,
           regexp_replace(trim(naics), '\.0$', '') AS naics_cis,
           list_filter(regexp_split_to_array(service_address, '[^0-9]+'), lambda x: length(x) = 5)[-1] AS zip
    FROM service_accounts
),
lost AS (
    SELECT *, CASE WHEN length(trim(account_id)) BETWEEN 1 AND 9 THEN lpad(trim(account_id), 10, '0')
                   ELSE nullif(trim(account_id), '') END AS account
    FROM monthly
    WHERE account_id IS NOT NULL AND NOT EXISTS (FROM usage u WHERE u.account_id = monthly.account_id)
)
SELECT DISTINCT l.account_id, l.Year_Month, c.customer_id, c.naics_cis, c.zip, k.county_name AS county,
       ltrim(regexp_replace(k.fips_county, '\.0$', ''), '0') AS fips_county, l.sum_kwh
FROM lost l
JOIN mended c ON c.account = l.account
JOIN naics_codes n ON n.naics = c.naics_cis
JOIN zip_areas z ON z.zip = c.zip
JOIN county_codes k ON lower(k.county_name) = lower(z.county) AND k.state = 'California'
