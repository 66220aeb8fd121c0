SELECT row_number() OVER (ORDER BY product, offer_date) AS line_no, product, offer_date, our_rank
FROM {{our_product_ranks}}
