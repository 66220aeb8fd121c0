SELECT product, dates[3] AS confirmed_date, dates[1] AS since_date,
       lag(our_rank) OVER (PARTITION BY product ORDER BY dates[1]) AS old_rank, our_rank AS new_rank
FROM {{our_rank_runs}}
WHERE len(dates) >= 3
QUALIFY old_rank <> new_rank
