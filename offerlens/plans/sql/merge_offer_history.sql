WITH incoming AS (SELECT DISTINCT * FROM {{clean_offers}})
SELECT 'incoming' AS origin, raw_id AS origin_id, channel, product, offer_date, seller, price
FROM incoming
UNION ALL
SELECT 'history', offer_id, channel, product, offer_date, seller, price
FROM offer_history h
ANTI JOIN incoming i
    ON i.channel = h.channel AND i.offer_date = h.offer_date
    AND i.product IS NOT DISTINCT FROM h.product AND i.seller IS NOT DISTINCT FROM h.seller
