SELECT price_raw, count(*) AS n_rows, price FROM {{typed_offers}} GROUP BY ALL
