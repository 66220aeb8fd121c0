WITH pages AS (
    SELECT channel, url, max(fetched_at) FILTER (http_status = 200 AND fetch_error IS NULL) AS last_good_at
    FROM watch_urls LEFT JOIN page_responses USING (channel, url)
    WHERE regexp_matches(url, '^https?://')
    GROUP BY ALL
    HAVING last_good_at IS NULL OR last_good_at < TIMESTAMPTZ '2026-01-06 00:00:00+00'
)
SELECT channel, url, last_good_at,
       count(DISTINCT response_id) FILTER (last_good_at IS NULL OR fetched_at > last_good_at) AS n_failures,
       row_number() OVER (PARTITION BY channel ORDER BY last_good_at NULLS FIRST, url) AS queue_no
FROM pages LEFT JOIN page_responses USING (channel, url)
GROUP BY channel, url, last_good_at
