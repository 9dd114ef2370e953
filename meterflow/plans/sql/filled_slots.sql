WITH {parsed}, {holidays}, {gaps}, {slots}, {donors},
donor_times AS (
    SELECT DISTINCT s.source_file, s.account_id, s.ts,
           CAST(d.donor_date AS TIMESTAMP) + (s.ts - CAST(CAST(s.ts AS DATE) AS TIMESTAMP)) AS donor_ts
    FROM slots s JOIN donors d ON d.date = CAST(s.ts AS DATE)
),
vals AS (SELECT source_file, account_id, ts, avg(kwh) AS v FROM valid WHERE kwh IS NOT NULL GROUP BY ALL)
SELECT t.source_file, t.account_id, t.ts, avg(v.v) AS kwh, CAST(count(v.v) AS INT) AS n_donors
FROM donor_times t LEFT JOIN vals v
  ON v.source_file = t.source_file AND v.account_id = t.account_id AND v.ts = t.donor_ts
GROUP BY ALL
