WITH {parsed}, {gaps},
g AS (SELECT source_file, account_id, count(*) AS n_gaps, sum(n_slots) AS n_missing FROM gaps GROUP BY ALL),
l AS (SELECT source_file, account_id, count(*) AS n_lines, count(DISTINCT ts) AS n_times,
             min(ts) AS first_ts, max(ts) AS last_ts FROM valid GROUP BY ALL)
SELECT l.source_file, l.account_id, n_lines, n_times, first_ts, last_ts,
       CAST(coalesce(n_gaps, 0) AS BIGINT) AS n_gaps, CAST(coalesce(n_missing, 0) AS BIGINT) AS n_missing,
       n_times / (n_times + coalesce(n_missing, 0)) AS completeness
FROM l LEFT JOIN g USING (source_file, account_id)
