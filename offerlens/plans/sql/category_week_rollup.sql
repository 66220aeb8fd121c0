WITH cases AS (
    SELECT product, our_rank, coalesce(category, 'unknown') AS category,
           date_trunc('week', offer_date)::DATE AS week_start
    FROM {{our_product_ranks}} LEFT JOIN {{product_categories}} USING (product)
)
SELECT CASE grouping(category, week_start) WHEN 0 THEN 'week' WHEN 1 THEN 'category' ELSE 'total' END AS grain,
       category, week_start, count(*) AS n_cases, count(DISTINCT product) AS n_products,
       count(*) FILTER (our_rank = 1) AS n_cheapest, avg(our_rank) AS mean_rank
FROM cases
GROUP BY ROLLUP (category, week_start)
HAVING count(*) > 0
