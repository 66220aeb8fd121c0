WITH prices AS MATERIALIZED {{day_prices}},
cuts AS (
    SELECT product, offer_date AS cut_date
    FROM prices
    WHERE seller = 'Our company'
    QUALIFY exact < lag(exact) OVER (PARTITION BY product ORDER BY offer_date)
),
faced AS (
    SELECT product, cut_date, seller, arg_max(exact, offer_date) AS baseline
    FROM cuts JOIN prices USING (product)
    WHERE seller <> 'Our company' AND cut_date - offer_date BETWEEN 0 AND 3
    GROUP BY ALL
),
answers AS (
    SELECT product, cut_date, seller,
           min(offer_date - cut_date) FILTER (offer_date - cut_date BETWEEN 1 AND 3 AND exact < baseline) AS lag_days
    FROM faced JOIN prices USING (product, seller)
    GROUP BY product, cut_date, seller
)
SELECT seller, count(*) AS n_faced, count(lag_days) AS n_followed, avg(lag_days) AS mean_lag_days
FROM answers
GROUP BY seller
