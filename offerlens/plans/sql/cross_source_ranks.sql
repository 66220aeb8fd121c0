WITH renamed AS (
    SELECT coalesce(m.product, o.product) AS product, offer_date, seller, price
    FROM offer_history o LEFT JOIN {{title_catalog_match}} m ON m.title = o.product AND channel IN ('amazon', 'ebay')
)
SELECT product, offer_date, matched.our_rank, matched.n_sellers, plain.our_rank AS plain_rank
FROM (WITH offer_history AS (SELECT * FROM renamed) SELECT * FROM {{our_product_ranks}}) matched
LEFT JOIN {{our_product_ranks}} plain USING (product, offer_date)
