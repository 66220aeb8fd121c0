-- Day prices over the offers of at least a cent.
SELECT product, offer_date, seller, avg(micros) / 1e6 AS price, sum(micros) * 1000000000000 // count(*) AS exact
FROM {{named_offers}} o
WHERE o.price >= 0.01
GROUP BY ALL
