slots AS (
    SELECT g.source_file, g.account_id, g.gap_start + to_minutes(15 * k.k) AS ts
    FROM gaps g, LATERAL (SELECT unnest(generate_series(1, g.n_slots)) AS k) k
)
