-- The cases of the price forecast: each product's lowest rival price in the last week, and the day after.
WITH latest AS (SELECT max(offer_date) AS day FROM offer_history),
lows AS (
    SELECT product, offer_date, min(price) AS low
    FROM {{named_offers}}
    WHERE price >= 0.01 AND seller <> 'Our company'
    GROUP BY ALL
)
SELECT product, offer_date AS forecast_date, lag(low) OVER (PARTITION BY product ORDER BY offer_date) AS last_low,
       low AS actual
FROM lows
QUALIFY offer_date >= (SELECT day - 6 FROM latest) AND last_low IS NOT NULL
UNION ALL
SELECT product, (SELECT day + 1 FROM latest), arg_max(low, offer_date), NULL
FROM lows
WHERE offer_date >= (SELECT day - 6 FROM latest)
GROUP BY product
