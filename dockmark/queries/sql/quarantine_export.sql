SELECT seq, id, barrio, estado, slots_value AS slots_libres, slots_libres AS _raw_slots_libres, extraction_date,
    _ingest_ts, _source_file, _batch_id, reasons AS _quarantine_reason, DATE '2025-04-01' AS run_date
FROM checked_readings
WHERE NOT is_valid
