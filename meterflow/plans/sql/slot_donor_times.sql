WITH {parsed}, {holidays}, {gaps}, {slots}, {donors}
SELECT s.source_file, s.account_id, s.ts, d.rank,
       CAST(d.donor_date AS TIMESTAMP) + (s.ts - CAST(CAST(s.ts AS DATE) AS TIMESTAMP)) AS donor_ts
FROM slots s JOIN donors d ON d.date = CAST(s.ts AS DATE)
