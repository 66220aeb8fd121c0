SELECT offer_date, seller, count(*) AS n_offers, avg(micros) / 1e6 AS price,
       rank() OVER (PARTITION BY offer_date ORDER BY sum(micros) * 1000000000000 // count(*)) AS price_rank
FROM (SELECT offer_date, seller, round(price * 1e6)::HUGEINT AS micros FROM offer_history WHERE seller IS NOT NULL)
GROUP BY offer_date, seller
