cust_zip AS (
    SELECT account_id, service_address, naics,
           coalesce(trim(split_part(
               CASE WHEN strpos(regexp_replace(service_address, '(CA)+$', ''), 'CA') = 0
                    THEN regexp_replace(service_address, '(CA)+$', '')
                    ELSE regexp_extract(regexp_replace(service_address, '(CA)+$', ''), '.*CA(.*)$', 1) END,
               '-', 1)), '') AS zip
    FROM service_accounts
),
enriched AS (
    SELECT c.account_id, c.naics AS naics_cis, c.zip, c.service_address,
           n.naics_description, n.major_sector, n.naics_category, n.naics_ab1,
           z.county, z.electric_utility_service_area, substr(k.fips_county, 1, 4) AS fips_county, k.state
    FROM cust_zip c
    JOIN naics_codes n ON n.naics = c.naics
    JOIN zip_areas z ON z.zip = c.zip
    JOIN county_codes k ON k.county_name = z.county AND k.state = 'California'
)
