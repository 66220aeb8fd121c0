SELECT offer_id, product, offer_date, seller,
       CASE WHEN repriced THEN round_even(price * 85e-2 * 100, 0) / 100 ELSE price END AS price, repriced
FROM (
    SELECT *, seller IS NOT DISTINCT FROM 'Our company' AND offer_date = max(offer_date) OVER () AS repriced
    FROM offer_history
)
