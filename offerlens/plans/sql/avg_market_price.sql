SELECT offer_date, round_even(sum(round(price * 1e6)::HUGEINT) / (count(*) * 1e4), 0) / 100 AS avg_market_price
FROM offer_history
WHERE seller IS DISTINCT FROM 'Our company'
GROUP BY ALL
