WITH ranges AS (
    SELECT product, seller, count(*) OVER (PARTITION BY seller) AS size FROM {{named_offers}} GROUP BY product, seller
)
SELECT a.seller AS seller_a, b.seller AS seller_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM ranges a JOIN ranges b ON a.product = b.product AND a.seller < b.seller
GROUP BY a.seller, b.seller, a.size, b.size
HAVING count(*) >= 3
