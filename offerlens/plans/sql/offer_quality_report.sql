SELECT channel, (landed_at AT TIME ZONE 'UTC')::DATE AS landed_date,
       count(*) AS n_rows, count(*) - count(DISTINCT raw_id) AS n_repeats,
       count(DISTINCT raw_id) FILTER (offer_date IS NULL) AS n_bad_date,
       count(DISTINCT raw_id) FILTER (offer_date IS NOT NULL AND price_raw = 'Sold Out') AS n_sold_out,
       count(DISTINCT raw_id) FILTER (offer_date IS NOT NULL AND price IS NULL) - n_sold_out AS n_bad_price,
       count(DISTINCT raw_id) FILTER (offer_date IS NOT NULL AND price IS NOT NULL) AS n_valid
FROM {{typed_offers}}
GROUP BY 1, 2
