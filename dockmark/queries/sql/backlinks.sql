SELECT slug, source_slug, source_title, count(source_slug) OVER (PARTITION BY slug) AS backlink_count
FROM page_nodes
LEFT JOIN (SELECT DISTINCT slug AS source_slug, title AS source_title, unnest(links) AS node FROM site_pages) USING (node)
