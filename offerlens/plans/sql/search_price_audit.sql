WITH hits AS (
    SELECT *, regexp_extract(snippet, '(^|[^0-9.,])([0-9]+(\.[0-9]{3})*,[0-9]{2})[ \x{A0}]?€', 2) AS strict_text
    FROM {{search_results}}
    WHERE is_hit
)
SELECT search_id, search_text, max(price) FILTER (is_chosen) AS taken_price,
       translate(arg_min(strict_text, result_no) FILTER (strict_text <> ''), ',.', '.')::DOUBLE AS strict_price
FROM hits JOIN {{judged_searches}} USING (search_id)
GROUP BY ALL
HAVING taken_price IS DISTINCT FROM strict_price
