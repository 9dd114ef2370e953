WITH {parsed}, {gaps}
SELECT * FROM gaps
