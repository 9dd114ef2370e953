SELECT c.account_id, c.service_address, c.naics AS naics_cis,
       n.naics_description, n.major_sector, n.naics_category, n.naics_ab1
FROM service_accounts c JOIN naics_codes n ON n.naics = c.naics
