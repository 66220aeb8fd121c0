WITH prices AS MATERIALIZED {{day_prices}},
known AS (
    SELECT o.product, o.offer_date, r.seller, r.offer_date < o.offer_date AS carried, r.exact < o.exact AS cheaper
    FROM prices o
    LEFT JOIN prices r ON r.product = o.product AND r.seller <> o.seller AND o.offer_date - r.offer_date BETWEEN 0 AND 3
    WHERE o.seller = 'Our company'
    QUALIFY row_number() OVER (PARTITION BY o.product, o.offer_date, r.seller ORDER BY r.offer_date DESC) = 1
)
SELECT product, offer_date, count(seller) AS n_rivals, count(*) FILTER (carried) AS n_carried,
       1 + count(*) FILTER (cheaper) AS our_rank, 1 + count(*) FILTER (cheaper AND NOT carried) AS plain_rank
FROM known
GROUP BY ALL
