WITH ends AS (
    SELECT src AS node, 1 AS edges FROM site_edges
    UNION ALL SELECT dst, 1 FROM site_edges WHERE src <> dst
    UNION ALL SELECT node, 0 FROM page_nodes)
SELECT node, CASE WHEN node LIKE 'tags/%' THEN '#' || substr(node, 6) ELSE title END AS label,
    CAST(sum(edges) AS BIGINT) AS degree, 2 + sqrt(sum(edges)) AS weight
FROM ends LEFT JOIN page_nodes USING (node)
GROUP BY ALL
