WITH {enriched}
SELECT account_id, service_address, zip FROM cust_zip
