SELECT CAST(row_number() OVER (
        ORDER BY modified_at DESC NULLS LAST, CASE WHEN modified_at IS NULL THEN lower(title) END, file_path, slug)
        AS INTEGER) AS position,
    slug, title, modified_at, greatest(count(*) OVER () - 3, 0) AS remaining
FROM site_pages
QUALIFY position <= 3
