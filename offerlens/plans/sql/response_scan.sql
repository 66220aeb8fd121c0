SELECT request_id, channel, url,
       CASE WHEN response_id IS NULL THEN 'no_response' WHEN fetch_error IS NULL THEN 'usable' ELSE 'fetch_error' END
           AS outcome,
       response_id, http_status, body
FROM watch_urls LEFT JOIN page_responses USING (channel, url)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
