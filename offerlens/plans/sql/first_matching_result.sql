SELECT search_id, snippet, price
FROM {{judged_searches}} LEFT JOIN (SELECT * FROM {{search_results}} WHERE is_chosen) USING (search_id)
WHERE outcome = 'usable'
