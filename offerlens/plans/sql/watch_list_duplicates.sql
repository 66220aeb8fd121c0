WITH parts AS (
    SELECT request_id, channel, split_part(regexp_replace(url, '^[\pZ\t-\r]+|[\pZ\t-\r]+$', '', 'g'), '#', 1) AS address,
           regexp_extract(address, '(?i)^https?://[^/?]+') AS host,
           list_sort(list_filter(
               string_split(regexp_extract(address, '\?(.*)', 1), '&'),
               lambda pair: NOT regexp_full_match(split_part(pair, '=', 1), '|utm_[a-z]+|ref|pos|tag|gclid|fbclid')
           )) AS parameters
    FROM watch_urls
),
pages AS (
    SELECT request_id, channel,
           CASE WHEN host <> '' AND NOT regexp_matches(address, '\s') THEN concat_ws(
               '?', lower(host) || split_part(address, '?', 1)[length(host) + 1:],
               nullif(array_to_string(parameters, '&'), '')
           ) END AS page
    FROM parts
)
SELECT * EXCLUDE (first_id),
       CASE WHEN page IS NULL THEN 'no_url' WHEN first_id < request_id THEN 'duplicate' ELSE 'keep' END AS verdict,
       CASE WHEN verdict = 'duplicate' THEN first_id END AS duplicate_of
FROM (SELECT *, min(request_id) OVER (PARTITION BY channel, page) AS first_id FROM pages)
