WITH titles AS (
    SELECT DISTINCT product AS title FROM offer_history WHERE product IS NOT NULL AND channel IN ('amazon', 'ebay')
),
candidates AS (
    SELECT title_a AS title, title_b AS product, similarity
    FROM {{title_similarities}}
    WHERE similarity >= 3 / 5 AND title_b IN (SELECT product FROM product_catalog)
    UNION
    SELECT product, product, 1 FROM product_catalog
)
SELECT title, product, similarity
FROM titles LEFT JOIN candidates USING (title)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY title = product DESC, similarity DESC, product) = 1
