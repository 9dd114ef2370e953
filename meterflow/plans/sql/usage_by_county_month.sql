WITH {monthly}, {enriched}, {usage}
SELECT county, fips_county, Year_Month, sum(sum_kwh) AS total_kwh, sum(sum_Extrapolated_value) AS filled_kwh,
       count(DISTINCT account_id) AS n_accounts
FROM usage GROUP BY ALL
