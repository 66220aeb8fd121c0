SELECT raw_id, product, DATE '2026-01-06' + unnest(range(21))::INTEGER AS offer_date, seller, price
FROM {{clean_offers}}
