SELECT *, CASE WHEN slug = 'index' THEN '/' ELSE regexp_replace(slug, '/index$', '/') END AS node
FROM site_pages
