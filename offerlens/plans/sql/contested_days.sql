-- Our day price and the lowest of a rival, for each product and date that has both.
SELECT product, coalesce(category, 'unknown') AS category, offer_date,
       min(price) FILTER (seller = 'Our company') AS our_price,
       min(price) FILTER (seller <> 'Our company') AS rival_price,
       min(exact) FILTER (seller = 'Our company') = min(exact) AS leads
FROM {{day_prices}} LEFT JOIN {{product_categories}} USING (product)
GROUP BY 1, 2, 3
HAVING our_price IS NOT NULL AND rival_price IS NOT NULL
