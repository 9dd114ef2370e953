WITH {parsed}, {gaps}, {slots}
SELECT * FROM slots
