WITH prices AS {{positive_day_prices}}
SELECT r.seller, date_trunc('week', offer_date)::DATE AS week_start,
       count(*) FILTER (r.exact < o.exact) AS n_cheaper, count(*) FILTER (r.exact = o.exact) AS n_equal,
       count(*) FILTER (r.exact > o.exact) AS n_dearer, median(r.price / o.price) AS median_ratio
FROM prices o JOIN prices r USING (product, offer_date)
WHERE o.seller = 'Our company' AND r.seller <> o.seller
GROUP BY 1, 2
