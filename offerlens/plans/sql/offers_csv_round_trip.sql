SELECT nullif(product, '') AS product, nullif(date_raw, '') AS date_raw, nullif(seller, '') AS seller,
       nullif(price_raw, '') AS price_raw
FROM raw_offers
