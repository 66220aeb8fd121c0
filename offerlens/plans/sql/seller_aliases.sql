WITH spellings AS (
    SELECT seller, count(*) AS n_offers,
           trim(regexp_replace(replace(lower(seller), 'ß', 'ss'), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS words,
           replace(regexp_replace(words, '( (ag|co|gbr|gmbh|inc|kg|llc|ltd|ohg|ug))+$', ''), ' ', '') AS key
    FROM offer_history
    GROUP BY seller
)
SELECT seller,
       first(seller) OVER (PARTITION BY key ORDER BY seller <> 'Our company', n_offers DESC, seller) AS main_name,
       n_offers, main_name = 'Our company' AS looks_like_us
FROM spellings
WHERE key <> ''
QUALIFY seller <> main_name
