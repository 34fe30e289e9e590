SELECT src, dst, kind
FROM site_edges
