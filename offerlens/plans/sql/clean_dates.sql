SELECT date_raw, count(*) AS n_rows, offer_date FROM {{typed_offers}} GROUP BY ALL
