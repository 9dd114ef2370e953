parsed_fields AS (
    SELECT source_file, line_no, Account_ID AS account_id, date, time, kwh AS kwh_text, peak_kwh AS peak_text,
           regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 3) AS y_text,
           regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 1) AS m_text,
           regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 2) AS d_text
    FROM meter_readings
    WHERE date IS NOT NULL AND date <> 'date'
),
parsed_typed AS (
    SELECT *,
           CASE WHEN y_text = '' THEN NULL
                ELSE try_strptime(printf('%04d-%02d-%02d',
                        CASE WHEN length(y_text) = 2 THEN
                                 CASE WHEN y_text::INT >= 69 THEN 1900 ELSE 2000 END + y_text::INT
                             ELSE y_text::INT END,
                        m_text::INT, d_text::INT), '%Y-%m-%d')::DATE END AS day,
           CASE WHEN time = '24:00:00' THEN 86400
                WHEN regexp_full_match(time, '(\d{1,2}):([0-5]\d):([0-5]\d)')
                     AND split_part(time, ':', 1)::INT <= 23
                THEN split_part(time, ':', 1)::INT * 3600 + split_part(time, ':', 2)::INT * 60
                     + split_part(time, ':', 3)::INT END AS secs,
           CASE WHEN regexp_full_match(kwh_text, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)[ \t]*')
                THEN try_cast(trim(kwh_text, ' 	') AS DOUBLE) END AS kwh_raw,
           CASE WHEN regexp_full_match(peak_text, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)[ \t]*')
                THEN try_cast(trim(peak_text, ' 	') AS DOUBLE) END AS peak_raw
    FROM parsed_fields
),
parsed AS (
    SELECT source_file, line_no, account_id,
           CASE WHEN day IS NOT NULL AND secs IS NOT NULL
                THEN CAST(day AS TIMESTAMP) + to_seconds(secs) END AS ts,
           CASE WHEN isfinite(kwh_raw) THEN kwh_raw END AS kwh,
           CASE WHEN isfinite(peak_raw) THEN peak_raw END AS peak_kwh,
           (account_id IS NOT NULL AND day IS NOT NULL AND secs IS NOT NULL) AS valid
    FROM parsed_typed
),
valid AS (SELECT * FROM parsed WHERE valid)
