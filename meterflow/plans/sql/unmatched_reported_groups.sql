WITH {monthly}, {enriched}, {usage}, {sales}
SELECT s.* FROM sales s
WHERE NOT EXISTS (SELECT 1 FROM usage u
                  WHERE u.Year_Month = s.q_yearmonth AND u.naics_cis = s.NAICS AND u.fips_county = s.countyCode)
