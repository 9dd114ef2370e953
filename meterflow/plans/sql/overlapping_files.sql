WITH {parsed},
r AS (SELECT account_id, source_file, min(ts) AS s, max(ts) AS e FROM valid GROUP BY ALL)
SELECT a.account_id, a.source_file AS file_a, b.source_file AS file_b,
       greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end
FROM r a JOIN r b ON a.account_id = b.account_id AND a.source_file < b.source_file
WHERE greatest(a.s, b.s) <= least(a.e, b.e)
