WITH listed AS (
    SELECT search_id, json_extract(try_cast(body AS JSON), '$.organic_results[*]') AS entries
    FROM {{judged_searches}}
    WHERE outcome = 'usable'
),
results AS (
    SELECT search_id, result_no, coalesce(entry ->> 'link', '') AS link, coalesce(entry ->> 'snippet', '') AS snippet,
           contains(link, 'vergleich.example') AND contains(snippet, '€') AS is_hit
    FROM (SELECT search_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS result_no FROM listed)
)
SELECT *, is_hit AND count(*) FILTER (is_hit) OVER (PARTITION BY search_id ORDER BY result_no) = 1 AS is_chosen,
       try_cast(translate(regexp_extract(snippet, '[0-9]{1,3}(\.[0-9]{3})*,[0-9]{2}'), ',.', '.') AS DOUBLE) AS price
FROM results
