WITH histories AS (
    SELECT id, extraction_date,
        list({'barrio': barrio, 'estado': estado, 'slots': slots} ORDER BY _ingest_ts, _source_file, seq) AS v,
        last(_source_file ORDER BY _ingest_ts, _source_file, seq) AS last_source_file
    FROM checked_readings
    WHERE is_valid
    GROUP BY id, extraction_date)
SELECT id, extraction_date, len(v) AS versions,
    len([i FOR i IN range(1, len(v)) IF v[i] IS DISTINCT FROM v[i + 1]]) AS changes,
    v[1].barrio AS first_barrio, v[-1].barrio AS last_barrio, v[1].estado AS first_estado,
    v[-1].estado AS last_estado, v[1].slots AS first_slots, v[-1].slots AS last_slots, last_source_file
FROM histories
WHERE v[1] IS DISTINCT FROM v[-1]
