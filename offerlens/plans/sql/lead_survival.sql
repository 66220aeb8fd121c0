WITH leads AS (
    SELECT category, min(offer_date) FILTER (NOT leads) OVER later AS lost_on,
           coalesce(lost_on, max(offer_date) OVER later) - offer_date AS days_held
    FROM {{contested_days}}
    WINDOW later AS (PARTITION BY product ORDER BY offer_date DESC)
    QUALIFY leads AND NOT lead(leads) OVER later
),
durations AS (
    SELECT category, d.days_held, count(*) AS n_at_risk, count(lost_on) FILTER (l.days_held = d.days_held) AS n_lost
    FROM (SELECT DISTINCT category, days_held FROM leads) d JOIN leads l USING (category)
    WHERE l.days_held >= d.days_held
    GROUP BY 1, 2
)
SELECT *, product(1 - n_lost / n_at_risk) OVER (PARTITION BY category ORDER BY days_held) AS survival
FROM durations
