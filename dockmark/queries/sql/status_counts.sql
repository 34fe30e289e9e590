SELECT estado, count(*) AS station_days, count(DISTINCT id) AS stations,
    CAST(row_number() OVER (ORDER BY count(*) DESC, estado) AS INTEGER) AS position
FROM clean_readings
GROUP BY estado
