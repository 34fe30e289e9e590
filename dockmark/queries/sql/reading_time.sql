SELECT slug, words, CAST(ceil(words / 200) AS BIGINT) AS minutes
FROM (
    SELECT slug, len(regexp_extract_all(page_text, '[^\t-\r\x{85}\p{Z}]+')) AS words
    FROM site_pages
    WHERE page_text <> '')
