SELECT id, extraction_date, count(*) OVER station_day AS rejected_rows, reasons AS _quarantine_reason,
    estado, slots_libres, _source_file, _ingest_ts
FROM checked_readings
WINDOW station_day AS (PARTITION BY id, extraction_date)
QUALIFY NOT bool_or(is_valid) OVER station_day
    AND row_number() OVER (station_day ORDER BY _ingest_ts DESC, _source_file DESC, seq DESC) = 1
