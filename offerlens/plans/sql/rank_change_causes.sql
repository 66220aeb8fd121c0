WITH prices AS MATERIALIZED {{day_prices}},
sides AS (
    SELECT c.product, r.seller,
           max(r.exact) FILTER (r.offer_date = c.prev_date) AS rival_before,
           max(r.exact) FILTER (r.offer_date = c.curr_date) AS rival_after,
           max(earlier.exact) AS ours_before, max(later.exact) AS ours_after
    FROM {{rank_changes}} c
    JOIN prices earlier
        ON (earlier.product, earlier.offer_date, earlier.seller) = (c.product, c.prev_date, 'Our company')
    JOIN prices later ON (later.product, later.offer_date, later.seller) = (c.product, c.curr_date, 'Our company')
    JOIN prices r ON r.product = c.product AND r.offer_date IN (c.prev_date, c.curr_date) AND r.seller <> 'Our company'
    GROUP BY ALL
)
SELECT product, seller,
       coalesce(rival_after < ours_after, false)::BIGINT - coalesce(rival_before < ours_before, false)::BIGINT AS effect,
       CASE WHEN rival_before IS NULL THEN 'entered'
            WHEN rival_after IS NULL THEN 'left'
            WHEN ours_before = ours_after THEN 'rival_moved'
            WHEN rival_before = rival_after THEN 'we_moved'
            ELSE 'both_moved' END AS cause
FROM sides
WHERE effect <> 0
