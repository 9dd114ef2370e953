WITH {sales}
SELECT * FROM sales
