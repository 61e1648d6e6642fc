-- uses: expected_stops
WITH trips AS (
    SELECT trip_id, route_id, max(operator) AS operator, max(spine) AS spine,
        min(first_seen_at) AS first_seen, max(last_seen_at) AS last_seen,
        max(stop_sequence) AS last_stop_sequence, min(stop_sequence) AS first_stop
    FROM trip_observations
    WHERE service_date = DATE '2026-04-01' AND first_seen_at > TIMESTAMPTZ '2026-04-01 15:00:00+00'
    GROUP BY ALL
)
SELECT * EXCLUDE (first_stop), true AS confirmed_ghost
FROM trips JOIN expected_stops USING (trip_id)
WHERE last_seen < TIMESTAMPTZ '2026-04-01 17:45:00+00'
    AND last_stop_sequence < 0.8 * expected_total_stops AND first_stop <= 5
