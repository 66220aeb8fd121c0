-- The raw offers with their date and price, each null if it cannot be read.
SELECT * EXCLUDE (bare),
       CASE WHEN regexp_full_match(date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_raw >= '0001'
            THEN try_cast(date_raw AS DATE) END AS offer_date,
       CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(bare AS DOUBLE))
            THEN try_cast(bare AS DOUBLE) END AS price
FROM (SELECT *, trim(translate(price_raw, '€$,', ''), e' \t\n\f\r' || chr(11)) AS bare FROM raw_offers)
