WITH runs AS (
    SELECT product, seller, min(offer_date) AS valid_from, max(offer_date) AS last_seen, count(*) AS n_dates,
           min(price) AS price
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product, seller ORDER BY offer_date)
                  - row_number() OVER (PARTITION BY product, seller, exact ORDER BY offer_date) AS run
        FROM {{day_prices}}
    )
    GROUP BY product, seller, exact, run
)
SELECT product, seller, valid_from, lead(valid_from) OVER listing AS valid_to, last_seen, n_dates, price,
       lag(price) OVER listing AS prev_price
FROM runs
WINDOW listing AS (PARTITION BY product, seller ORDER BY valid_from)
