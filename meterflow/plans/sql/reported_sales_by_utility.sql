WITH {sales}
SELECT utility, q_yearmonth, count(*) AS n_lines, sum(kwh) AS total_kwh FROM sales_lines GROUP BY ALL
