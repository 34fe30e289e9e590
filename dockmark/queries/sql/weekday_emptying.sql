WITH compared AS (
    SELECT station_id, register.barrio, CAST(isodow(extraction_date) AS INTEGER) AS weekday, slots >= docks AS is_empty,
        slots >= docks AND lag(slots) OVER (PARTITION BY id ORDER BY extraction_date) < docks AS is_emptying
    FROM clean_readings JOIN station_register AS register ON id = CAST(station_id AS VARCHAR) AND docks > 0),
counted AS (
    SELECT barrio, weekday, count(*) AS observations, count(*) FILTER (is_empty) AS empty_observations,
        count(*) FILTER (is_emptying) AS emptyings, count(DISTINCT station_id) FILTER (is_emptying) AS stations_emptied,
        count(*) FILTER (is_empty) / count(*) AS empty_share
    FROM compared
    WHERE barrio IS NOT NULL
    GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY barrio ORDER BY emptyings DESC, weekday) AS INTEGER) AS position
FROM counted
