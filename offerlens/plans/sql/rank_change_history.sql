SELECT product, lag(dates[-1]) OVER runs AS prev_date, lag(our_rank) OVER runs AS prev_rank,
       dates[1] AS curr_date, our_rank AS curr_rank, dates[1] - lag(dates[1]) OVER runs AS days_held
FROM {{our_rank_runs}}
WINDOW runs AS (PARTITION BY product ORDER BY dates[1])
QUALIFY prev_date IS NOT NULL
