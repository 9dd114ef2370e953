WITH {monthly}, {enriched}, {usage}, {sales},
u AS (SELECT * FROM usage WHERE Year_Month IN (SELECT q_yearmonth FROM sales)),
s AS (SELECT * FROM sales WHERE q_yearmonth IN (SELECT Year_Month FROM usage)),
um AS (SELECT Year_Month, naics_cis, sum(sum_kwh) AS m, count(DISTINCT account_id) AS n FROM u GROUP BY ALL),
sm AS (SELECT q_yearmonth, NAICS, sum(sum_qfer_kwh) AS r FROM s GROUP BY ALL),
ui AS (SELECT naics_cis, fips_county, sum(sum_kwh) AS m, count(DISTINCT account_id) AS n FROM u GROUP BY ALL),
si AS (SELECT NAICS, countyCode, sum(sum_qfer_kwh) AS r FROM s GROUP BY ALL),
uc AS (SELECT Year_Month, fips_county, sum(sum_kwh) AS m, count(DISTINCT account_id) AS n FROM u GROUP BY ALL),
sc AS (SELECT q_yearmonth, countyCode, sum(sum_qfer_kwh) AS r FROM s GROUP BY ALL),
pairs AS (
    SELECT 'month_industry' AS pair, Year_Month, naics_cis, NULL AS fips_county, m, n, r
    FROM um JOIN sm ON Year_Month = q_yearmonth AND naics_cis = NAICS
    UNION ALL
    SELECT 'industry_county', NULL, naics_cis, fips_county, m, n, r
    FROM ui JOIN si ON naics_cis = NAICS AND fips_county = countyCode
    UNION ALL
    SELECT 'month_county', Year_Month, NULL, fips_county, m, n, r
    FROM uc JOIN sc ON Year_Month = q_yearmonth AND fips_county = countyCode
)
SELECT pair, Year_Month, naics_cis, fips_county, m AS metered_kwh, n AS n_accounts, r AS reported_kwh,
       CASE WHEN r <> 0 THEN m / r END AS ratio
FROM pairs
