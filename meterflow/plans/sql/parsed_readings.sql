WITH {parsed}
SELECT source_file, line_no, account_id, ts, kwh, peak_kwh, valid FROM parsed
