WITH {parsed}, {gaps}
SELECT * FROM gaps WHERE gap_minutes >= 1440
