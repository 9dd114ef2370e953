WITH {parsed},
w AS (SELECT source_file, line_no, account_id, ts,
             max(ts) OVER (PARTITION BY source_file, account_id ORDER BY line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM valid)
SELECT *, date_diff('second', ts, latest_before) / 60.0 AS behind_minutes FROM w WHERE latest_before > ts
