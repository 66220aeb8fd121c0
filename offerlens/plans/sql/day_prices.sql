-- The mean price per product, date and seller. "exact" is the same mean as an integer, for comparisons.
SELECT product, offer_date, seller, avg(micros) / 1e6 AS price, sum(micros) * 1000000000000 // count(*) AS exact
FROM {{named_offers}}
GROUP BY ALL
