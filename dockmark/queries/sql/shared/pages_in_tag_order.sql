SELECT tag,
    CAST(row_number() OVER (
        PARTITION BY tag
        ORDER BY regexp_matches(slug, '(^|/)index$') DESC, modified_at DESC NULLS LAST,
            CASE WHEN modified_at IS NULL THEN lower(title) END, file_path, slug) AS INTEGER) AS position,
    slug, title, modified_at, count(*) OVER (PARTITION BY tag) AS page_count
FROM tagged_pages JOIN site_pages USING (slug)
