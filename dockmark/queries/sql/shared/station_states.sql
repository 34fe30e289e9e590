SELECT station_id, observed_at, barrio,
    CASE WHEN trunc(slots) >= docks THEN 'bikes' WHEN trunc(slots) = 0 THEN 'docks' ELSE 'nothing' END AS lacks
FROM (
    SELECT *, try_cast(
        regexp_extract(slots_libres, '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*$', 1) AS DOUBLE) AS slots
    FROM station_observations)
JOIN station_register USING (station_id)
WHERE estado IN ('libre', 'ocupado') AND slots >= 0 AND slots < pow(2, 63) AND observed_at IS NOT NULL AND docks > 0
QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY seq DESC) = 1
