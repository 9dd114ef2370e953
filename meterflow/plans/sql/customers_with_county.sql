WITH {enriched}
SELECT c.account_id, c.zip, z.county, substr(k.fips_county, 1, 4) AS fips_county, k.state
FROM cust_zip c JOIN zip_areas z ON z.zip = c.zip JOIN county_codes k ON k.county_name = z.county
