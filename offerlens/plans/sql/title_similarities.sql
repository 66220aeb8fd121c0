-- Every pair of titles or catalog names that share a token, in both orders and each with itself.
WITH uses AS (
    SELECT title, len(tokens) AS size, unnest(tokens) AS token
    FROM (
        SELECT product AS title, list_distinct(regexp_extract_all(lower(product), '[\p{L}\p{Nd}]+')) AS tokens
        FROM (SELECT product FROM offer_history UNION SELECT product FROM product_catalog)
    )
)
SELECT a.title AS title_a, b.title AS title_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM uses a JOIN uses b USING (token)
GROUP BY a.title, b.title, a.size, b.size
