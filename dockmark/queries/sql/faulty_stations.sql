WITH runs AS (
    SELECT id, count(*) AS length
    FROM (
        SELECT id, extraction_date - CAST(row_number() OVER (PARTITION BY id ORDER BY extraction_date) AS INTEGER) AS run
        FROM reported_days
        WHERE is_bad)
    GROUP BY id, run)
SELECT id, count(*) AS reported_days, count(*) FILTER (is_bad) AS bad_days,
    count(*) FILTER (is_bad) / count(*) AS bad_share, max(longest) AS longest_bad_run,
    max(extraction_date) FILTER (is_bad) AS last_bad_date
FROM reported_days JOIN (SELECT id, max(length) AS longest FROM runs GROUP BY id) USING (id)
GROUP BY id
