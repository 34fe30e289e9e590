SELECT id, extraction_date, barrio, estado, slots AS slots_libres, _ingest_ts, _source_file, _batch_id
FROM clean_readings
