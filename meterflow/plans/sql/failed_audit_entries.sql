SELECT audit_file, Source,
       CASE WHEN Destination IS NULL OR trim(Destination) = '' THEN 'no_destination'
            WHEN Row_Count IS NULL OR NOT regexp_full_match(Row_Count, '\d+') THEN 'bad_count'
            ELSE 'no_lines' END AS reason
FROM run_audit
WHERE Source IS DISTINCT FROM 'Source'
  AND (Destination IS NULL OR trim(Destination) = '' OR Row_Count IS NULL
       OR NOT regexp_full_match(Row_Count, '\d+') OR regexp_full_match(Row_Count, '0+'))
