WITH attempts AS (
    SELECT channel, request_id, response_id AS attempt, http_status, fetched_at,
           CASE WHEN fetch_error IS NOT NULL THEN 'fetch_error'
                WHEN response_id IS NOT NULL THEN 'usable' END AS outcome
    FROM watch_urls LEFT JOIN page_responses USING (channel, url)
    UNION
    SELECT 'search', catalog_id, search_id, http_status, fetched_at, outcome
    FROM {{search_requests}} LEFT JOIN {{judged_searches}} USING (search_text)
)
SELECT channel, request_id, count(attempt) OVER (PARTITION BY channel, request_id) AS n_attempts,
       http_status, fetched_at, coalesce(outcome, 'no_response') AS outcome
FROM attempts
QUALIFY row_number() OVER (PARTITION BY channel, request_id ORDER BY fetched_at DESC, attempt DESC) = 1
