WITH compared AS (
    SELECT station_id, barrio, CAST(hour(timezone('UTC', observed_at)) AS INTEGER) AS hour_of_day,
        lacks = 'bikes' AS is_empty,
        lacks = 'bikes' AND lag(lacks) OVER (PARTITION BY station_id ORDER BY observed_at) <> 'bikes' AS is_emptying
    FROM station_states),
counted AS (
    SELECT barrio, hour_of_day, count(*) AS observations, count(*) FILTER (is_empty) AS empty_observations,
        count(*) FILTER (is_emptying) AS emptyings, count(DISTINCT station_id) FILTER (is_emptying) AS stations_emptied,
        count(*) FILTER (is_empty) / count(*) AS empty_share
    FROM compared
    WHERE barrio IS NOT NULL
    GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY barrio ORDER BY emptyings DESC, hour_of_day) AS INTEGER) AS position
FROM counted
