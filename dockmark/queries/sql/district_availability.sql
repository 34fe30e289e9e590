SELECT barrio, round_even(CAST(sum(slots) AS DOUBLE) / count(*) * 100, 0) / 100 AS disponibilidad_media,
    count(*) AS station_days
FROM clean_readings
WHERE barrio IS NOT NULL
GROUP BY barrio
