WITH {monthly}, {enriched}, {usage}, {sales}
SELECT u.*, s.NAICS, s.countyCode, s.q_yearmonth, s.sum_qfer_kwh
FROM usage u JOIN sales s
  ON u.Year_Month = s.q_yearmonth AND u.naics_cis = s.NAICS AND u.fips_county = s.countyCode
