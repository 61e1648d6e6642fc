-- uses: stop_sightings
WITH changes AS (
    SELECT * FROM trip_observations
    UNION ALL BY NAME
    SELECT *, collected_at AS first_seen_at, collected_at AS last_seen_at FROM stop_sightings
)
SELECT *,
    row_number() OVER (ORDER BY first_seen_at, snapshot_id NULLS FIRST, entity_pos, stop_pos) AS f,
    row_number() OVER (ORDER BY last_seen_at, snapshot_id NULLS FIRST, entity_pos, stop_pos) AS l
FROM changes
