WITH stations AS (
    SELECT barrio, id, CAST(sum(slots) AS DOUBLE) / count(*) AS mean_slots, count(*) AS days
    FROM clean_readings
    WHERE id IS NOT NULL AND barrio IS NOT NULL
    GROUP BY barrio, id)
SELECT barrio, need, CAST(place AS INTEGER) AS position, id, mean_slots, days
FROM (
    SELECT *, 'bikes' AS need, row_number() OVER (PARTITION BY barrio ORDER BY mean_slots DESC, days DESC, id) AS place
    FROM stations
    UNION ALL
    SELECT *, 'docks', row_number() OVER (PARTITION BY barrio ORDER BY mean_slots, days DESC, id)
    FROM stations)
WHERE place <= 10
