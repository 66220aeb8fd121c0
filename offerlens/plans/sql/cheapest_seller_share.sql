WITH entries AS (
    SELECT *, count(*) FILTER (price_rank = 1) OVER contest AS n_winners
    FROM {{product_daily_rank}}
    WINDOW contest AS (PARTITION BY product, offer_date)
    QUALIFY count(*) OVER contest >= 2
)
SELECT seller, count(*) AS n_contests, count(*) FILTER (price_rank = 1) AS n_wins,
       count(*) FILTER (price_rank = 1 AND n_winners = 1) AS n_sole_wins, n_wins / n_contests AS win_rate,
       avg(price_rank) AS mean_rank
FROM entries
GROUP BY seller
