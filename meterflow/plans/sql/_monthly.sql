curated_typed AS (
    SELECT Account_ID AS account_id,
           regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 3) AS y_text,
           regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 1) AS m_text,
           regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 2) AS d_text,
           CASE WHEN regexp_full_match(kwh, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)[ \t]*')
                THEN try_cast(trim(kwh, ' 	') AS DOUBLE) END AS kwh_raw,
           coalesce(contains(status, 'Y'), false) AS filled
    FROM curated_readings
    WHERE date IS NOT NULL AND date <> 'date'
),
curated_lines AS (
    SELECT account_id,
           CASE WHEN y_text = '' THEN NULL
                ELSE try_strptime(printf('%04d-%02d-%02d',
                        CASE WHEN length(y_text) = 2 THEN
                                 CASE WHEN y_text::INT >= 69 THEN 1900 ELSE 2000 END + y_text::INT
                             ELSE y_text::INT END,
                        m_text::INT, d_text::INT), '%Y-%m-%d')::DATE END AS day,
           CASE WHEN isfinite(kwh_raw) THEN kwh_raw END AS kwh,
           filled
    FROM curated_typed
),
monthly AS (
    SELECT account_id, coalesce(strftime(day, '%y%m'), '') AS Year_Month,
           sum(kwh) AS sum_kwh, sum(CASE WHEN filled THEN kwh END) AS sum_Extrapolated_value
    FROM curated_lines GROUP BY ALL
)
