WITH {monthly},
r AS (SELECT Year_Month, account_id, sum_kwh,
             row_number() OVER (PARTITION BY Year_Month ORDER BY sum_kwh DESC, account_id) AS rank
      FROM monthly WHERE account_id IS NOT NULL AND sum_kwh IS NOT NULL AND length(Year_Month) = 4)
SELECT Year_Month, CAST(rank AS INT) AS rank, account_id, sum_kwh FROM r WHERE rank <= 10
