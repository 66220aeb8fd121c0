SELECT section, row_number() OVER (PARTITION BY section ORDER BY offer_date, offer_id) AS line_no,
       offer_date, offer_id, product, seller, price
FROM (
    (SELECT 'first_offers' AS section, * FROM offer_history ORDER BY offer_date, offer_id LIMIT 28)
    UNION ALL BY NAME
    (SELECT DISTINCT 'first_dates' AS section, offer_date FROM offer_history ORDER BY offer_date LIMIT 5)
    UNION ALL BY NAME
    (SELECT DISTINCT 'last_dates' AS section, offer_date FROM offer_history ORDER BY offer_date DESC LIMIT 5)
)
