-- uses: timed_calls, expected_stops
SELECT trip_id, count(DISTINCT edition)::INT AS editions, max(edition) AS edition,
    max(expected_total_stops) AS total_stops,
    min(departure_secs) FILTER (in_force) AS start_secs,
    max(arrival_secs) FILTER (in_force) AS end_secs,
    count(*) FILTER (arrival_time <> '' AND arrival_secs IS NULL
                     OR departure_time <> '' AND departure_secs IS NULL) AS bad_rows
FROM timed_calls JOIN expected_stops USING (trip_id) GROUP BY trip_id
