SELECT product, seller, offer_date, price, lag(price) OVER listing AS prev_price, min(price) OVER month AS low_30d,
       coalesce(exact < min(exact) OVER month, false) AS is_new_low
FROM {{day_prices}}
WINDOW listing AS (PARTITION BY product, seller ORDER BY offer_date),
       month AS (listing RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY exact < lag(exact) OVER listing
