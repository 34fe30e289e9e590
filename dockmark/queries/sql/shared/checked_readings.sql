SELECT *, reasons = '' AS is_valid, CASE WHEN reasons = '' THEN CAST(trunc(slots_value) AS BIGINT) END AS slots
FROM (
    SELECT *, concat_ws(';',
        CASE WHEN estado IS NULL OR estado NOT IN ('libre', 'ocupado') THEN 'estado_invalido' END,
        CASE WHEN slots_value IS NULL THEN 'slots_no_numerico' END,
        CASE WHEN slots_value < 0 THEN 'slots_negativo' END) AS reasons
    FROM (
        SELECT *, CASE WHEN abs(parsed) < pow(2, 63) THEN parsed + 0.0 END AS slots_value
        FROM (
            SELECT *, try_cast(
                regexp_extract(slots_libres, '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*$', 1)
                AS DOUBLE) AS parsed
            FROM station_readings)))
