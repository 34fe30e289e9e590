SELECT *
FROM checked_readings
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY id, extraction_date ORDER BY _ingest_ts DESC, _source_file DESC, seq DESC) = 1
