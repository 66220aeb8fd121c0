-- The stored offers that have a product and a seller, with the price in whole millionths.
SELECT *, round(price * 1e6)::HUGEINT AS micros
FROM offer_history
WHERE product IS NOT NULL AND seller IS NOT NULL
