-- uses: poll_log, expected_stops
WITH sweeps AS (
    SELECT to_timestamp(1800 * unnest(generate_series(
        (epoch_us(min(collected_at)) + 1799999999) // 1800000000,
        epoch_us(max(collected_at)) // 1800000000
    ))) AS sweep_at
    FROM feed_entities
), firsts AS (
    SELECT trip_id, stop_id, stop_sequence, service_date, route_id, operator, spine,
        collected_at AS first_seen_at
    FROM poll_log
    QUALIFY row_number() OVER (PARTITION BY trip_id, stop_id, stop_sequence, service_date
                               ORDER BY collected_at, snapshot_id, entity_pos, stop_pos) = 1
), seen AS (
    SELECT sweep_at, f.*, max(collected_at) AS last_seen_at
    FROM sweeps
    JOIN firsts f ON service_date = timezone('UTC', sweep_at)::DATE
        AND first_seen_at > sweep_at - INTERVAL 3 HOUR AND first_seen_at <= sweep_at
    JOIN poll_log USING (trip_id, stop_id, stop_sequence, service_date)
    WHERE collected_at <= sweep_at
    GROUP BY ALL
), flags AS (
    SELECT trip_id, route_id, max(operator) AS operator, max(spine) AS spine,
        min(first_seen_at) AS first_seen, max(last_seen_at) AS last_seen,
        max(stop_sequence) AS last_stop_sequence, expected_total_stops,
        true AS confirmed_ghost, sweep_at
    FROM seen JOIN expected_stops USING (trip_id)
    WHERE last_seen_at < sweep_at - INTERVAL 15 MINUTE
    GROUP BY sweep_at, trip_id, route_id, expected_total_stops
    HAVING last_stop_sequence < 0.8 * expected_total_stops AND min(stop_sequence) <= 5
)
SELECT * FROM flags QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY sweep_at, route_id) = 1
