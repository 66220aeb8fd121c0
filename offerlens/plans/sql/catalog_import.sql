SELECT catalog_id, c.product,
       CASE WHEN c.product IS NULL THEN 'no_product' WHEN c.catalog_url IS NULL THEN 'no_url'
            WHEN ok.our_price IS NULL THEN 'no_price' ELSE 'ok' END AS verdict,
       ok.our_price, n_same_name, price_conflict
FROM product_catalog c
LEFT JOIN (
    SELECT catalog_id, our_price, count(*) OVER same AS n_same_name,
           count(DISTINCT our_price) OVER same > 1 AS price_conflict
    FROM {{complete_catalog}}
    WINDOW same AS (PARTITION BY product)
) ok USING (catalog_id)
