SELECT reason, CASE WHEN reason = 'estado_invalido' THEN estado ELSE slots_libres END AS raw_value,
    count(*) AS row_count, count(DISTINCT id) AS stations, min(extraction_date) AS first_date,
    max(extraction_date) AS last_date, count(*) / sum(count(*)) OVER (PARTITION BY reason) AS share
FROM (SELECT *, unnest(string_split(reasons, ';')) AS reason FROM checked_readings WHERE NOT is_valid)
GROUP BY reason, raw_value
