WITH sound_offers AS (SELECT * FROM offer_history ANTI JOIN {{price_outliers}} USING (offer_id)),
ranks AS (WITH offer_history AS (SELECT * FROM sound_offers) SELECT * FROM {{carried_forward_ranks}})
SELECT c.*, earlier.our_rank AS sound_prev_rank, later.our_rank AS sound_curr_rank,
       sign(later.our_rank - earlier.our_rank) IS DISTINCT FROM sign(curr_rank - prev_rank) AS is_false_alarm
FROM {{rank_changes}} c
LEFT JOIN ranks earlier ON earlier.product = c.product AND earlier.offer_date = prev_date
LEFT JOIN ranks later ON later.product = c.product AND later.offer_date = curr_date
