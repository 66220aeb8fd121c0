SELECT *
FROM {{title_similarities}}
WHERE title_a < title_b AND similarity >= 7 / 10
  AND title_a IN (SELECT product FROM offer_history) AND title_b IN (SELECT product FROM offer_history)
