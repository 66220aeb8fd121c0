-- The category of the first catalog row of each name.
SELECT product, category FROM product_catalog QUALIFY row_number() OVER (PARTITION BY product ORDER BY catalog_id) = 1
