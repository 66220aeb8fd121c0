WITH lows AS (
    SELECT product, offer_date, min(price) AS low, first(seller ORDER BY price, seller) AS seller,
           lag(low) OVER (PARTITION BY product ORDER BY offer_date) AS prev_low
    FROM {{named_offers}}
    WHERE price >= 0.01
    GROUP BY product, offer_date
),
moves AS (
    SELECT *, low BETWEEN prev_low / 2 AND prev_low AS is_cut,
           offer_date - lag(offer_date) OVER (PARTITION BY product ORDER BY offer_date) AS pause
    FROM lows
    WHERE low <> prev_low
)
SELECT product, min(offer_date) AS first_date, max(offer_date) AS last_date, count(*) AS n_cuts,
       count(DISTINCT seller) AS n_sellers, bool_or(seller = 'Our company') AS we_took_part,
       max(prev_low) AS start_price, min(low) AS end_price
FROM (
    SELECT *, count(*) FILTER (NOT is_cut OR pause > 3) OVER (PARTITION BY product ORDER BY offer_date) AS war
    FROM moves
)
WHERE is_cut
GROUP BY product, war
HAVING n_cuts >= 3 AND n_sellers > 1
