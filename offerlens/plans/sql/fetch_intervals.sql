WITH listings AS (
    SELECT product, seller, max(last_seen) - min(valid_from) AS n_days, count(*) - 1 AS n_changes
    FROM {{price_periods}}
    WHERE seller <> 'Our company'
    GROUP BY ALL
)
SELECT *, (n_changes + 14 * (sum(n_changes) OVER shop + 1) / (sum(n_days) OVER shop + 1)) / (n_days + 14)
           AS changes_per_day,
       greatest(least(floor(-ln(0.75) / changes_per_day), 14), 1)::BIGINT AS interval_days
FROM listings
WINDOW shop AS (PARTITION BY seller)
