-- uses: observation_changes, expected_stops
WITH sweeps AS (
    SELECT unnest(generate_series(
        TIMESTAMPTZ '2026-04-01 18:30:00+00', max(landed_at), INTERVAL 30 MINUTE
    )) AS sweep_at
    FROM feed_entities
), seen AS (
    SELECT sweep_at, trip_id, stop_sequence, arg_min(route_id, f) AS route_id,
        arg_min(operator, f) AS operator, arg_min(spine, f) AS spine,
        min(first_seen_at) AS first_seen_at, max(last_seen_at) AS last_seen_at
    FROM sweeps JOIN observation_changes ON service_date = timezone('UTC', sweep_at)::DATE
    WHERE landed_at IS NULL OR landed_at <= sweep_at
    GROUP BY sweep_at, trip_id, stop_id, stop_sequence
), flags AS (
    SELECT trip_id, route_id, max(operator) AS operator, max(spine) AS spine,
        min(first_seen_at) AS first_seen, max(last_seen_at) AS last_seen,
        max(stop_sequence) AS last_stop_sequence, expected_total_stops,
        true AS confirmed_ghost, sweep_at
    FROM seen JOIN expected_stops USING (trip_id)
    WHERE last_seen_at < sweep_at - INTERVAL 15 MINUTE AND first_seen_at > sweep_at - INTERVAL 3 HOUR
    GROUP BY sweep_at, trip_id, route_id, expected_total_stops
    HAVING last_stop_sequence < 0.8 * expected_total_stops AND min(stop_sequence) <= 5
)
SELECT * FROM flags ANTI JOIN ghost_bus_candidates USING (trip_id)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY sweep_at, route_id) = 1
