-- The longest runs of dates on which our rank for a product stayed the same.
SELECT product, our_rank, list(offer_date ORDER BY offer_date) AS dates
FROM (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY offer_date)
              - row_number() OVER (PARTITION BY product, our_rank ORDER BY offer_date) AS run
    FROM {{our_product_ranks}}
)
GROUP BY product, our_rank, run
