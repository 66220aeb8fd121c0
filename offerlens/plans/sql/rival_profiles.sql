-- The figures by which rivals are sorted into segments.
SELECT seller, count(DISTINCT product) AS n_products, avg(changed::INTEGER) AS change_rate,
       avg(leads::INTEGER) AS lead_rate
FROM (
    SELECT seller, product, exact <> lag(exact) OVER (PARTITION BY product, seller ORDER BY offer_date) AS changed,
           exact = min(exact) OVER (PARTITION BY product, offer_date) AS leads
    FROM {{day_prices}}
)
WHERE seller <> 'Our company'
GROUP BY seller
HAVING count(changed) >= 10
