WITH {parsed}
SELECT f.source_file, f.line_no, f.account_id AS Account_ID, f.date, f.time, f.kwh_text AS kwh,
       CASE WHEN f.account_id IS NULL THEN 'missing_account'
            WHEN f.day IS NULL THEN 'bad_date'
            ELSE 'bad_time' END AS reason
FROM parsed_typed f
WHERE f.account_id IS NULL OR f.day IS NULL OR f.secs IS NULL
