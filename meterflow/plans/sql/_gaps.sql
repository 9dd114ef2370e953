series_times AS (SELECT DISTINCT source_file, account_id, ts FROM valid),
neighbours AS (
    SELECT source_file, account_id,
           lag(ts) OVER (PARTITION BY source_file, account_id ORDER BY ts) AS gap_start, ts AS gap_end
    FROM series_times
),
gaps AS (
    SELECT source_file, account_id, gap_start, gap_end,
           date_diff('second', gap_start, gap_end) / 60.0 AS gap_minutes,
           CAST(floor((date_diff('second', gap_start, gap_end) - 300) / 900) AS BIGINT) AS n_slots
    FROM neighbours
    WHERE gap_start IS NOT NULL AND date_diff('second', gap_start, gap_end) >= 1200
)
