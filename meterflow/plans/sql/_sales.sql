sales_lines AS (
    SELECT *, coalesce(substr(year, 3) || substr(lpad(month, 2, '0'), 1, 2), '') AS q_yearmonth
    FROM reported_sales
),
sales AS (
    SELECT NAICS, countyCode, q_yearmonth, sum(kwh) AS sum_qfer_kwh FROM sales_lines GROUP BY ALL
)
