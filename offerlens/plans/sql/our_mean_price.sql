SELECT offer_date, round_even(sum(round(price * 1e6)::HUGEINT) / (count(*) * 1e4), 0) / 100 AS our_price
FROM offer_history
WHERE seller = 'Our company'
GROUP BY ALL
