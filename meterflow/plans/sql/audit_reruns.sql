SELECT Source, count(DISTINCT audit_file) AS n_runs, count(*) AS n_rows
FROM run_audit WHERE Source IS DISTINCT FROM 'Source'
GROUP BY ALL HAVING count(DISTINCT audit_file) >= 2
