SELECT seller, seller IS NOT DISTINCT FROM 'Our company' AS is_ours, count(*) AS n_offers,
       count(DISTINCT product) AS n_products
FROM offer_history
GROUP BY seller
