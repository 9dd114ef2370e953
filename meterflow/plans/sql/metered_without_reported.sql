WITH {monthly}, {enriched}, {usage}, {sales}
SELECT u.* FROM usage u
WHERE NOT EXISTS (SELECT 1 FROM sales s
                  WHERE u.Year_Month = s.q_yearmonth AND u.naics_cis = s.NAICS AND u.fips_county = s.countyCode)
