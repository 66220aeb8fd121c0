SELECT offer_date, min(price) AS min_market_price
FROM offer_history
WHERE seller IS DISTINCT FROM 'Our company'
GROUP BY ALL
