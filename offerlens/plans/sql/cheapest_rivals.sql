WITH prices AS {{day_prices}},
last_seen AS (
    SELECT * FROM prices WHERE seller <> 'Our company' QUALIFY offer_date = max(offer_date) OVER (PARTITION BY product)
)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY r.exact, r.seller) AS place,
       offer_date, r.seller, r.price, o.price AS our_price
FROM last_seen r LEFT JOIN (SELECT * FROM prices WHERE seller = 'Our company') o USING (product, offer_date)
QUALIFY place <= 3
