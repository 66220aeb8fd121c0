WITH discounted AS (
    SELECT product, offer_date, discount_pct, round_even(price * factor * 100, 0)::HUGEINT * 10000 AS micros
    FROM (
        SELECT *, unnest([5, 10, 15, 20])::BIGINT AS discount_pct, unnest([95e-2, 9e-1, 85e-2, 8e-1]) AS factor
        FROM {{named_offers}}
        WHERE seller = 'Our company' AND offer_date = (SELECT max(offer_date) FROM offer_history)
    )
),
ours AS (
    SELECT product, offer_date, discount_pct, avg(micros) / 1e6 AS new_price,
           sum(micros) * 1000000000000 // count(*) AS new_exact
    FROM discounted
    GROUP BY ALL
)
SELECT product, discount_pct, new_price, our_rank AS old_rank,
       1 + count(*) FILTER (seller <> 'Our company' AND exact < new_exact) AS new_rank
FROM ours
JOIN {{our_product_ranks}} USING (product, offer_date)
JOIN {{day_prices}} USING (product, offer_date)
GROUP BY ALL
