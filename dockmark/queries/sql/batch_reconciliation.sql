SELECT r._batch_id, count(*) AS rows_read, count(*) FILTER (NOT r.is_valid) AS quarantined,
    count(*) FILTER (r.seq = winner.seq) AS kept,
    count(*) FILTER (r.is_valid AND r.seq <> winner.seq AND r._batch_id = winner._batch_id) AS superseded_within,
    count(*) FILTER (r.is_valid AND r._batch_id <> winner._batch_id) AS superseded_by_other,
    count(DISTINCT r._source_file) AS files,
    CAST(max(CAST(timezone('UTC', r._ingest_ts) AS DATE) - r.extraction_date) AS INTEGER) AS max_delay_days
FROM checked_readings AS r
LEFT JOIN clean_readings AS winner ON r.id IS NOT DISTINCT FROM winner.id AND r.extraction_date = winner.extraction_date
GROUP BY r._batch_id
