WITH prices AS (
    SELECT *, CASE WHEN seller = 'Our company' THEN 'ours' ELSE 'market' END AS side,
           dense_rank() OVER (PARTITION BY seller = 'Our company' ORDER BY offer_date) AS date_no
    FROM {{positive_day_prices}}
),
links AS (
    SELECT later.side, later.offer_date, count(earlier.price) AS n_matched,
           coalesce(geomean(later.price / earlier.price), 1) AS link
    FROM prices later
    LEFT JOIN prices earlier
        ON earlier.product = later.product AND earlier.seller = later.seller AND earlier.date_no = later.date_no - 1
    GROUP BY 1, 2
)
SELECT *, 100 * product(link) OVER (PARTITION BY side ORDER BY offer_date) AS price_index
FROM links
