WITH {monthly}, {enriched}, {usage}, {sales},
steps AS (
    SELECT c.account_id,
           max(CASE WHEN NOT EXISTS (FROM naics_codes n WHERE n.naics = c.naics) THEN 1
                    WHEN NOT EXISTS (FROM zip_areas z WHERE z.zip = c.zip) THEN 2
                    WHEN NOT EXISTS (FROM zip_areas z JOIN county_codes k ON k.county_name = z.county WHERE z.zip = c.zip) THEN 3
                    ELSE 4 END) AS step
    FROM cust_zip c GROUP BY ALL
),
outcomes AS (
    SELECT m.Year_Month, m.sum_kwh,
           CASE WHEN EXISTS (FROM usage u JOIN sales s ON u.Year_Month = s.q_yearmonth AND u.naics_cis = s.NAICS
                                                      AND u.fips_county = s.countyCode
                             WHERE u.account_id = m.account_id AND u.Year_Month = m.Year_Month) THEN 'reconciled'
                WHEN EXISTS (FROM usage u WHERE u.account_id = m.account_id AND u.Year_Month = m.Year_Month) THEN 'no_reported_sales'
                WHEN t.step IS NULL THEN 'no_customer'
                ELSE ['no_naics', 'no_zip', 'no_county', 'not_california'][t.step] END AS outcome
    FROM monthly m LEFT JOIN steps t ON t.account_id = m.account_id
)
SELECT Year_Month, outcome, count(*) AS n_accounts, sum(sum_kwh) AS kwh FROM outcomes GROUP BY ALL
