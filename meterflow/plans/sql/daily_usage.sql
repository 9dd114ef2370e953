WITH {monthly}
SELECT account_id, day AS date, count(*) AS n_lines, count(*) FILTER (WHERE filled) AS n_filled,
       sum(kwh) AS kwh_sum, sum(CASE WHEN filled THEN kwh END) AS filled_kwh_sum
FROM curated_lines WHERE day IS NOT NULL GROUP BY ALL
