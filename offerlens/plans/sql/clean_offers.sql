SELECT raw_id, channel, product, offer_date, seller, price
FROM {{typed_offers}}
WHERE offer_date IS NOT NULL AND price IS NOT NULL
