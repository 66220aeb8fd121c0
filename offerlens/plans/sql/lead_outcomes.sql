-- The cases of the risk model: our leads in the last week, and whether each was lost on our next date.
SELECT product, offer_date, lead(our_rank) OVER (PARTITION BY product ORDER BY offer_date) > 1 AS lost
FROM {{our_product_ranks}}
QUALIFY our_rank = 1 AND offer_date >= (SELECT max(offer_date) - 6 FROM offer_history)
