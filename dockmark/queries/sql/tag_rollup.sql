SELECT tag, CAST(len(string_split(tag, '/')) AS INTEGER) AS level, count(*) AS page_count,
    count(*) FILTER (is_direct) AS direct_count, own.slug IS NOT NULL AS has_page, own.description
FROM tagged_pages LEFT JOIN site_pages AS own ON own.slug = 'tags/' || tag
GROUP BY ALL
