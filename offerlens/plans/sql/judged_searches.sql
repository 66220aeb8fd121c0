-- Each search attempt once, with whether its response can be used.
SELECT DISTINCT *,
       CASE WHEN fetch_error IS NOT NULL THEN 'fetch_error'
            WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN 'usable'
            ELSE 'bad_json' END AS outcome
FROM search_responses
