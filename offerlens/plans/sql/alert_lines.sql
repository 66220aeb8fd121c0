-- One line per alert setting with recipients and product for which the rank of its seller changed.
WITH changes AS (
    SELECT seller, product, lag(price_rank) OVER dates AS prev_rank,
           format('- {}: {} (on {}) -> {} (on {})', product, lag(price_rank) OVER dates, lag(offer_date) OVER dates,
                  price_rank, offer_date) AS line
    FROM {{product_daily_rank}}
    WINDOW dates AS (PARTITION BY seller, product ORDER BY offer_date)
    QUALIFY offer_date = max(offer_date) OVER (PARTITION BY seller, product) AND prev_rank <> price_rank
),
settings AS (
    SELECT setting_id, sender, coalesce(our_seller, 'Our company') AS seller,
           regexp_extract_all(recipients, '[^,\pZ\t-\r\x{85}]([^,]*[^,\pZ\t-\r\x{85}])?') AS recipients
    FROM alert_settings
)
SELECT setting_id, sender, recipients, array_to_string(recipients, ', ') AS to_header, product, line,
       row_number() OVER (PARTITION BY setting_id ORDER BY product) AS line_no
FROM settings JOIN changes USING (seller)
WHERE len(recipients) > 0
