WITH {monthly}, {enriched}, {usage}
SELECT * FROM usage
