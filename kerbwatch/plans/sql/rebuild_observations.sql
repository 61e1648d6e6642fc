-- uses: poll_log
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY collected_at, snapshot_id, entity_pos, stop_pos) AS n
    FROM poll_log
)
SELECT trip_id, first(route_id ORDER BY n) AS route_id, stop_id, stop_sequence, service_date,
    first(operator ORDER BY n) AS operator,
    first(direction_id ORDER BY n) AS direction_id,
    first(scheduled_arrival_secs ORDER BY n) AS scheduled_arrival_secs,
    last(actual_arrival_secs ORDER BY n) AS actual_arrival_secs,
    last(actual_departure_secs ORDER BY n) AS actual_departure_secs,
    last(reported_delay_seconds ORDER BY n) AS reported_delay_seconds,
    first(spine ORDER BY n) AS spine,
    min(collected_at) AS first_seen_at, max(collected_at) AS last_seen_at
FROM numbered GROUP BY trip_id, stop_id, stop_sequence, service_date
