WITH compact AS (
    SELECT DISTINCT raw_id, price, regexp_replace(price_raw, '[\pZ\t-\r\x{85}]', '', 'g') AS text
    FROM {{typed_offers}}
    WHERE channel IN ('amazon', 'ebay')
),
parts AS (
    SELECT raw_id, price,
           CASE regexp_extract(text, '€|EUR|\$|£')
               WHEN '€' THEN 'EUR' WHEN 'EUR' THEN 'EUR' WHEN '$' THEN 'USD' WHEN '£' THEN 'GBP' END AS currency,
           rtrim(regexp_extract(text, '[0-9][0-9.,]*'), '.,') AS number,
           length(regexp_extract(number, '[.,]([0-9]{1,2})$', 1)) AS n_decimals
    FROM compact
)
SELECT raw_id, currency,
       CASE WHEN currency IS NOT NULL AND number <> '' THEN (translate(number, '.,', '') || 'e-' || n_decimals)::DOUBLE
           END AS amount,
       CASE WHEN amount IS NULL THEN 'unread' WHEN price IS NULL THEN 'rescued' WHEN price = amount THEN 'same'
            ELSE 'misread' END AS verdict
FROM parts
