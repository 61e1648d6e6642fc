WITH polls AS (
    SELECT first_seen_at AS poll FROM trip_observations
    UNION
    SELECT last_seen_at FROM trip_observations
), gaps AS (
    SELECT poll AS gap_start, lead(poll) OVER (ORDER BY poll) AS gap_end FROM polls
    QUALIFY gap_end > gap_start + INTERVAL 5 MINUTE
)
SELECT *,
    (SELECT count(DISTINCT trip_id) FROM trip_observations
     WHERE first_seen_at <= gap_start AND last_seen_at >= gap_end) AS trips_spanning,
    (SELECT count(*) FROM ghost_bus_candidates
     WHERE last_seen BETWEEN gap_start - INTERVAL 2 MINUTE AND gap_start) AS suspect_flags
FROM gaps
