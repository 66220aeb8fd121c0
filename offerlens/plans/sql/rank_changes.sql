SELECT product, lag(offer_date) OVER dates AS prev_date, lag(our_rank) OVER dates AS prev_rank,
       offer_date AS curr_date, our_rank AS curr_rank
FROM {{our_product_ranks}}
WINDOW dates AS (PARTITION BY product ORDER BY offer_date)
QUALIFY offer_date = max(offer_date) OVER (PARTITION BY product) AND prev_rank <> curr_rank
