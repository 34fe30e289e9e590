SELECT slug, array_to_string(segments[1:depth], '/') AS tag, bool_or(depth = len(segments)) AS is_direct
FROM (
    SELECT slug, segments, generate_subscripts(segments, 1) AS depth
    FROM (SELECT slug, string_split(unnest(tags), '/') AS segments FROM site_pages))
GROUP BY ALL
