WITH {monthly}, {enriched}, {usage},
homes AS (
    SELECT DISTINCT ON (account_id, Year_Month) account_id, Year_Month, county, major_sector, sum_kwh
    FROM usage WHERE sum_kwh IS NOT NULL
    ORDER BY account_id, Year_Month, county NULLS LAST, major_sector NULLS LAST
),
sectors AS (
    SELECT Year_Month, county, major_sector, count(*) >= 5 AND 2 * max(abs(sum_kwh)) <= sum(abs(sum_kwh)) AS safe
    FROM homes GROUP BY ALL
),
after_sectors AS (
    SELECT h.*, s.safe AS in_sector
    FROM homes h JOIN sectors s ON h.Year_Month = s.Year_Month AND h.county = s.county
                               AND h.major_sector IS NOT DISTINCT FROM s.major_sector
),
counties AS (
    SELECT Year_Month, county, count(*) >= 5 AND 2 * max(abs(sum_kwh)) <= sum(abs(sum_kwh)) AS safe
    FROM after_sectors WHERE NOT in_sector GROUP BY ALL
),
levels AS (
    SELECT a.*, CASE WHEN in_sector THEN 'sector' WHEN c.safe THEN 'county' ELSE 'state' END AS level
    FROM after_sectors a LEFT JOIN counties c ON a.Year_Month = c.Year_Month AND a.county = c.county
),
released AS (
    SELECT Year_Month, level, CASE WHEN level <> 'state' THEN county END AS county,
           CASE WHEN level = 'sector' THEN major_sector END AS major_sector,
           count(*) AS n, sum(sum_kwh) AS kwh,
           count(*) >= 5 AND 2 * max(abs(sum_kwh)) <= sum(abs(sum_kwh)) AS safe
    FROM levels GROUP BY ALL
)
SELECT Year_Month, level, county, major_sector, CASE WHEN safe THEN n END AS n_accounts, CASE WHEN safe THEN kwh END AS total_kwh
FROM released
