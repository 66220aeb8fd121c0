SELECT catalog_id, product, 'site:vergleich.example ' || product AS search_text,
       'engine=google&q=' || replace(url_encode(search_text), '%20', '+') || '&hl=de&gl=de' AS query_string
FROM {{complete_catalog}}
