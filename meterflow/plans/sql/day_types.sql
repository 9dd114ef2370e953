WITH {parsed}, {holidays}, {donors}
SELECT date, day_type FROM typed
