SELECT offer_id, product, price, median_price,
       CASE WHEN price <= 0 THEN 'not_positive'
            WHEN n_positive >= 5 AND price > 8 * median_price THEN 'too_high'
            WHEN n_positive >= 5 AND 8 * price < median_price THEN 'too_low' END AS reason
FROM offer_history
JOIN (
    SELECT product, median(price) FILTER (price > 0) AS median_price, count(*) FILTER (price > 0) AS n_positive
    FROM offer_history
    GROUP BY product
) USING (product)
WHERE reason IS NOT NULL
