SELECT *
FROM product_catalog
WHERE product IS NOT NULL AND catalog_url IS NOT NULL AND NOT isnan(our_price)
