-- The valid raw offers on each of 21 days, with drifting prices and ours cut on the last day.
SELECT product, offer_date, seller,
       CASE WHEN seller = 'Our company' AND offer_date = DATE '2026-01-26'
            THEN round_even(drifted * 85e-2 * 100, 0) / 100 ELSE drifted END AS price
FROM (
    SELECT *, round_even(price * (1 + 2e-3 * (offer_date - DATE '2026-01-06')) * 100, 0) / 100 AS drifted
    FROM {{calendar_expand}}
)
