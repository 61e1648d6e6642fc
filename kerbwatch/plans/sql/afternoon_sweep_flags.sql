-- uses: expected_stops
SELECT trip_id, route_id, max(operator) AS operator, max(spine) AS spine,
    min(first_seen_at) AS first_seen, max(last_seen_at) AS last_seen,
    max(stop_sequence) AS last_stop_sequence, expected_total_stops, true AS confirmed_ghost, sweep_at
FROM generate_series(
    TIMESTAMPTZ '2026-04-01 12:30:00+00', TIMESTAMPTZ '2026-04-01 18:00:00+00', INTERVAL 30 MINUTE
) s(sweep_at)
JOIN trip_observations ON service_date = timezone('UTC', sweep_at)::DATE
    AND last_seen_at < sweep_at - INTERVAL 15 MINUTE AND first_seen_at > sweep_at - INTERVAL 3 HOUR
JOIN expected_stops USING (trip_id)
GROUP BY sweep_at, trip_id, route_id, expected_total_stops
HAVING last_stop_sequence < 0.8 * expected_total_stops AND min(stop_sequence) <= 5
