WITH answered AS (
    SELECT catalog_id, product, our_price, search_id
    FROM {{complete_catalog}} JOIN {{judged_searches}} ON search_text = 'site:vergleich.example ' || product
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY fetched_at DESC, search_id DESC) = 1
        AND outcome = 'usable'
)
SELECT catalog_id, product, DATE '2026-01-06' AS offer_date, 'Our company' AS seller, our_price AS price
FROM answered
UNION ALL
SELECT catalog_id, product, DATE '2026-01-06', 'Idealo marketplace', price
FROM answered JOIN {{search_results}} USING (search_id)
WHERE is_chosen AND price IS NOT NULL
