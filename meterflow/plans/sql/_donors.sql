span AS (SELECT min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM valid),
cal AS (
    SELECT CAST(d AS DATE) AS cdate,
           (CAST(d AS DATE) IN (SELECT hdate FROM holidays)) AS is_hol,
           isodow(CAST(d AS DATE)) >= 6 AS is_weekend
    FROM span, generate_series(CAST(span.lo AS TIMESTAMP) - INTERVAL 400 DAY, CAST(span.hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
),
typed AS (
    SELECT cdate AS date,
           CASE WHEN is_hol THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'workday' END AS day_type
    FROM cal, span WHERE cdate BETWEEN span.lo AND span.hi
),
ranked AS (
    SELECT t.date, t.day_type, c.cdate AS cand,
           row_number() OVER (PARTITION BY t.date ORDER BY c.cdate DESC) AS rank
    FROM typed t JOIN cal c
      ON c.cdate < t.date AND c.cdate >= t.date - 400
     AND CASE WHEN t.day_type = 'workday' THEN NOT c.is_weekend AND NOT c.is_hol ELSE c.is_weekend END
),
donors AS (
    SELECT r.date, r.day_type, CAST(r.rank AS INT) AS rank,
           CASE WHEN r.day_type = 'holiday'
                THEN coalesce((SELECT min(h.hdate) FROM holidays h WHERE h.hdate > r.cand AND h.hdate < r.date), r.cand)
                ELSE r.cand END AS donor_date
    FROM ranked r WHERE r.rank <= 3
)
