SELECT offer_id, offer_date, price, offer_date - min(offer_date) OVER () AS day_index,
       round_even(price * (1 + 2e-3 * day_index) * 100, 0) / 100 AS indexed_price
FROM offer_history
