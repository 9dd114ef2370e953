usage AS (
    SELECT e.account_id, e.naics_cis, e.zip, e.service_address, m.sum_kwh, e.fips_county,
           e.naics_description, e.major_sector, e.naics_category, e.electric_utility_service_area,
           e.naics_ab1, m.Year_Month, m.sum_Extrapolated_value, e.county
    FROM enriched e JOIN monthly m ON m.account_id = e.account_id
)
