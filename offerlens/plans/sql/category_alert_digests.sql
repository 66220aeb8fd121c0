WITH placed AS (
    SELECT coalesce(category, 'unknown') AS category,
           format('- {}: {} (on {}) -> {} (on {})', product, prev_rank, prev_date, curr_rank, curr_date) AS line,
           row_number() OVER (
               PARTITION BY coalesce(category, 'unknown') ORDER BY abs(curr_rank - prev_rank) DESC, product
           ) AS place
    FROM {{rank_changes}} LEFT JOIN {{product_categories}} USING (product)
)
SELECT category, count(*) AS n_changes, count(*) FILTER (place <= 5) AS n_shown,
       e'Rank change detected:\n\n' || string_agg(line, e'\n' ORDER BY place) FILTER (place <= 5)
           || e'\n\nAutomated notification (Task 4).' AS body
FROM placed
GROUP BY category
