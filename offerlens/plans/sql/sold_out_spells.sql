WITH days AS (
    SELECT channel, product, seller, offer_date, bool_and(price_raw IS NOT DISTINCT FROM 'Sold Out') AS sold_out
    FROM {{typed_offers}}
    WHERE channel IN ('amazon', 'ebay') AND offer_date IS NOT NULL AND seller IS NOT NULL AND product NOT IN ('', 'N/A')
    GROUP BY ALL
)
SELECT channel, product, seller, min(offer_date) AS first_date, max(offer_date) AS last_date,
       count(*) AS n_dates, back_date
FROM (
    SELECT *, min(offer_date) FILTER (NOT sold_out)
                  OVER (PARTITION BY channel, product, seller ORDER BY offer_date DESC) AS back_date
    FROM days
)
WHERE sold_out
GROUP BY channel, product, seller, back_date
