WITH fields AS (
    SELECT slug, 'title' AS field, title AS text FROM site_pages
    UNION ALL SELECT slug, 'content', page_text FROM site_pages
    UNION ALL SELECT slug, 'tags', array_to_string(tags, ' ') FROM site_pages)
SELECT field, token, slug, CAST(min(place) - 1 AS INTEGER) AS first_position, count(*) AS occurrences
FROM (
    SELECT field, slug, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT field, slug, regexp_extract_all(lower(text), '[^\t-\r\x{85}\p{Z}]+') AS tokens FROM fields))
GROUP BY ALL
