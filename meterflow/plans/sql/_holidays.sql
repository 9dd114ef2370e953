holidays AS (
    SELECT DISTINCT hdate FROM (
        SELECT try_strptime(printf('%04d-%s-%s',
                   2000 + regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3)::INT,
                   regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 1),
                   regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 2)), '%Y-%m-%d')::DATE AS hdate
        FROM holiday_calendar
        WHERE regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{2}')
    ) WHERE hdate IS NOT NULL
)
