SELECT count(*) AS n_rows, count(DISTINCT offer_date) AS n_dates, min(offer_date) AS first_date,
       max(offer_date) AS last_date
FROM offer_history
