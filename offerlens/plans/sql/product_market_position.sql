SELECT product, offer_date, min(price) FILTER (is_rival) AS min_market_price,
       round_even(sum(micros) FILTER (is_rival) / (count(*) FILTER (is_rival) * 1e4), 0) / 100 AS avg_market_price,
       round_even(sum(micros) FILTER (NOT is_rival) / (count(*) FILTER (NOT is_rival) * 1e4), 0) / 100 AS our_price,
       count(DISTINCT seller) - 1 AS n_rivals, our_rank
FROM (SELECT *, seller <> 'Our company' AS is_rival FROM {{named_offers}})
JOIN {{our_product_ranks}} USING (product, offer_date)
GROUP BY product, offer_date, our_rank
HAVING n_rivals > 0
