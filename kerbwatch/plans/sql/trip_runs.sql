-- uses: expected_stops
WITH runs AS (
    SELECT trip_id, service_date,
        first(route_id ORDER BY stop_sequence, stop_id) AS route_id,
        first(operator ORDER BY stop_sequence, stop_id) AS operator,
        first(spine ORDER BY stop_sequence, stop_id) AS spine,
        first(direction_id ORDER BY stop_sequence, stop_id) AS direction_id,
        min(stop_sequence) AS first_sequence,
        first(reported_delay_seconds ORDER BY stop_sequence, stop_id) AS first_delay,
        max(stop_sequence) AS last_sequence,
        last(stop_id ORDER BY stop_sequence, stop_id) AS last_stop_id,
        min(first_seen_at) AS first_seen, max(last_seen_at) AS last_seen
    FROM trip_observations WHERE trip_id <> '' GROUP BY trip_id, service_date
)
SELECT runs.*, expected_total_stops AS total_stops,
    CASE WHEN total_stops IS NULL THEN 'unscheduled'
         WHEN last_sequence >= 0.8 * total_stops THEN 'complete'
         WHEN last_seen >= TIMESTAMPTZ '2026-04-01 17:45:00+00' THEN 'open'
         WHEN first_sequence > 5 THEN 'joined_late' ELSE 'lost' END AS status
FROM runs LEFT JOIN expected_stops USING (trip_id)
