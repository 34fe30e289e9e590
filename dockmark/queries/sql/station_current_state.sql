SELECT id, extraction_date AS last_date, barrio, estado, slots AS slots_libres,
    CAST((SELECT max(extraction_date) FROM clean_readings) - extraction_date AS INTEGER) AS stale_days,
    slots - lag(slots) OVER (PARTITION BY id ORDER BY extraction_date) AS slots_change
FROM clean_readings
WHERE id IS NOT NULL
QUALIFY extraction_date = max(extraction_date) OVER (PARTITION BY id)
