WITH calendar AS (
    SELECT first_date + day_index::INTEGER AS offer_date, day_index
    FROM (SELECT first_date, unnest(range(last_date - first_date + 1)) AS day_index FROM {{offer_summary}})
)
SELECT offer_date, day_index, count(offer_id) AS n_offers, count(*) FILTER (seller = 'Our company') AS n_ours,
       count(*) FILTER ((landed_at AT TIME ZONE 'UTC')::DATE > offer_date) AS n_late
FROM calendar LEFT JOIN offer_history USING (offer_date)
GROUP BY offer_date, day_index
