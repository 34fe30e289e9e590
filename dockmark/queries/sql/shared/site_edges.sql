SELECT src, dst, 'link' AS kind
FROM (SELECT node AS src, unnest(links) AS dst FROM page_nodes)
WHERE dst IN (SELECT node FROM page_nodes)
UNION
SELECT src, regexp_replace('tags/' || tag, '/index$', '/'), 'tag'
FROM (SELECT node AS src, unnest(tags) AS tag FROM page_nodes)
WHERE tag IS NOT NULL
