SELECT days.*, (
        SELECT avg(slots)
        FROM clean_readings AS week
        WHERE week.barrio = days.barrio
            AND week.extraction_date BETWEEN days.extraction_date - 6 AND days.extraction_date
    ) AS week_mean_slots
FROM (
    SELECT barrio, extraction_date, count(*) AS stations, avg(slots) AS mean_slots,
        avg(CAST(estado = 'ocupado' AS INTEGER)) AS occupied_share, count(*) FILTER (slots = 0) AS full_stations
    FROM clean_readings
    WHERE barrio IS NOT NULL
    GROUP BY barrio, extraction_date) AS days
