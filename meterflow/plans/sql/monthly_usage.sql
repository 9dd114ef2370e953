WITH {monthly}
SELECT * FROM monthly
