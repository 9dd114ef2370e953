WITH {monthly}, {enriched}, {usage}, {sales},
g AS (SELECT Year_Month, naics_cis, fips_county, sum(sum_kwh) AS metered_kwh,
             count(DISTINCT account_id) AS n_accounts FROM usage GROUP BY ALL)
SELECT g.*, s.sum_qfer_kwh AS reported_kwh,
       CASE WHEN s.sum_qfer_kwh <> 0 THEN g.metered_kwh / s.sum_qfer_kwh END AS ratio
FROM g JOIN sales s ON g.Year_Month = s.q_yearmonth AND g.naics_cis = s.NAICS AND g.fips_county = s.countyCode
