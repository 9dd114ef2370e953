WITH {parsed}, {holidays}, {donors}
SELECT date, day_type, rank, donor_date FROM donors
