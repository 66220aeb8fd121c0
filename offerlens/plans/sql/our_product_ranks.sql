SELECT product, offer_date, price_rank AS our_rank, count(*) OVER (PARTITION BY product, offer_date) AS n_sellers
FROM {{product_daily_rank}}
QUALIFY seller = 'Our company'
