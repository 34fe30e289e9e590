SELECT station_id, min(observed_at) AS started_at, barrio, lacks, max(observed_at) AS last_seen_at,
    CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS ended_at, count(*) AS observations
FROM (
    SELECT *, lead(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS next_at,
        row_number() OVER (PARTITION BY station_id ORDER BY observed_at)
            - row_number() OVER (PARTITION BY station_id, lacks ORDER BY observed_at) AS run
    FROM station_states)
WHERE lacks <> 'nothing'
GROUP BY station_id, barrio, lacks, run
