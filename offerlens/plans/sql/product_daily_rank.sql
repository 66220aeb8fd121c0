SELECT product, offer_date, seller, price, rank() OVER (PARTITION BY product, offer_date ORDER BY exact) AS price_rank
FROM {{day_prices}}
