WITH priced AS (SELECT * FROM offer_history WHERE price >= 0.01),
informed AS (
    WITH offer_history AS (SELECT * FROM priced)
    SELECT *, (ceil(round(lag(rival_price) OVER (PARTITION BY product ORDER BY offer_date) * 100, 7)) - 1) / 100
               AS target
    FROM {{contested_days}}
    QUALIFY target IS NOT NULL
),
cases AS (
    SELECT *, CASE WHEN target >= round_even(our_price * ((100 - limit_pct) / 100) * 100, 0) / 100
                   THEN least(target, our_price) ELSE our_price END AS price
    FROM (SELECT *, unnest([2, 5, 10, 20])::BIGINT AS limit_pct FROM informed)
)
SELECT category, limit_pct, count(*) AS n_cases, count(*) FILTER (price < our_price) AS n_cuts,
       count(*) FILTER (leads) AS n_leads_actual, count(*) FILTER (price <= rival_price) AS n_leads_with_rule,
       100 * avg(1 - price / our_price) AS mean_discount_pct
FROM cases
GROUP BY ALL
