-- uses: observation_changes
SELECT trip_id, arg_min(route_id, f) AS route_id, stop_id, stop_sequence, service_date,
    arg_min(operator, f) AS operator, arg_min_null(direction_id, f) AS direction_id,
    arg_min_null(scheduled_arrival_secs, f) AS scheduled_arrival_secs,
    arg_max_null(actual_arrival_secs, l) AS actual_arrival_secs,
    arg_max_null(actual_departure_secs, l) AS actual_departure_secs,
    arg_max_null(reported_delay_seconds, l) AS reported_delay_seconds,
    arg_min(spine, f) AS spine, min(first_seen_at) AS first_seen_at, max(last_seen_at) AS last_seen_at
FROM observation_changes GROUP BY trip_id, stop_id, stop_sequence, service_date
