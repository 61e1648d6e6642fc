WITH redated AS (
    SELECT * EXCLUDE (service_date),
        CASE WHEN scheduled_arrival_secs IS NULL
             THEN (timezone('UTC', first_seen_at) - INTERVAL 4 HOUR)::DATE
             ELSE service_date END AS new_date,
        row_number() OVER (ORDER BY first_seen_at, service_date) AS f,
        row_number() OVER (ORDER BY last_seen_at, service_date) AS l
    FROM trip_observations
)
SELECT trip_id, first(route_id ORDER BY f) AS route_id, stop_id, stop_sequence,
    new_date AS service_date,
    first(operator ORDER BY f) AS operator,
    first(direction_id ORDER BY f) AS direction_id,
    first(scheduled_arrival_secs ORDER BY f) AS scheduled_arrival_secs,
    last(actual_arrival_secs ORDER BY l) AS actual_arrival_secs,
    last(actual_departure_secs ORDER BY l) AS actual_departure_secs,
    last(reported_delay_seconds ORDER BY l) AS reported_delay_seconds,
    first(spine ORDER BY f) AS spine,
    min(first_seen_at) AS first_seen_at, max(last_seen_at) AS last_seen_at, count(*) AS source_rows
FROM redated GROUP BY trip_id, stop_id, stop_sequence, new_date
