WITH {monthly}
SELECT account_id, coalesce(strftime(day, '%y%m'), '') AS Year_Month, count(*) AS n_lines,
       count(*) FILTER (WHERE filled) AS n_filled, count(*) FILTER (WHERE filled) / count(*) AS filled_share
FROM curated_lines GROUP BY ALL
