WITH medians AS (
    SELECT product, offer_date - DATE '1970-01-01' AS day, median(price) AS price
    FROM offer_history o
    WHERE product IS NOT NULL AND o.price >= 0.01 AND seller IS DISTINCT FROM 'Our company'
    GROUP BY ALL
)
SELECT product, count(*) AS n_dates, avg(price) AS mean_price,
       if(stddev_pop(price) < 1e-9, 0, stddev_pop(price)) AS deviation,
       if(abs(regr_slope(price, day)) < 1e-9, 0, regr_slope(price, day)) AS slope_per_day
FROM medians
GROUP BY product
HAVING count(*) >= 5
