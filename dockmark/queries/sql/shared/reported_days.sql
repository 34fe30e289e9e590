SELECT id, extraction_date, NOT bool_or(is_valid) AS is_bad
FROM checked_readings
WHERE id IS NOT NULL
GROUP BY id, extraction_date
