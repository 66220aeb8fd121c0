WITH offers AS (
    SELECT *, seller = 'Our company' AS is_ours,
           offer_date >= (SELECT max(offer_date) - 6 FROM offer_history) AS is_recent
    FROM {{named_offers}}
    WHERE product <> 'N/A'
)
SELECT product, count(DISTINCT seller) FILTER (is_recent) AS n_rivals, min(price) FILTER (is_recent) AS min_price,
       max(offer_date) FILTER (is_ours) AS our_last_date,
       coalesce(product IN (SELECT product FROM product_catalog), false) AS in_catalog
FROM offers
GROUP BY product
HAVING n_rivals >= 2 AND NOT bool_or(is_ours AND is_recent)
