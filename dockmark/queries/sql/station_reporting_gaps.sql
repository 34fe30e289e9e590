WITH gaps AS (
    SELECT id, extraction_date + 1 AS gap_start,
        lead(extraction_date) OVER (PARTITION BY id ORDER BY extraction_date) - 1 AS gap_end
    FROM clean_readings
    WHERE id IS NOT NULL)
SELECT gaps.id, gap_start, gap_end, CAST(gap_end - gap_start + 1 AS INTEGER) AS gap_days,
    CAST(count(extraction_date) AS INTEGER) AS rejected_days,
    CAST(gap_end - gap_start + 1 - count(extraction_date) AS INTEGER) AS silent_days
FROM gaps LEFT JOIN reported_days ON reported_days.id = gaps.id AND extraction_date BETWEEN gap_start AND gap_end
WHERE gap_start <= gap_end
GROUP BY gaps.id, gap_start, gap_end
