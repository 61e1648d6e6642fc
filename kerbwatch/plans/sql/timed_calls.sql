SELECT *,
    CASE WHEN regexp_full_match(arrival_time, '[0-9]?[0-9]:[0-5][0-9]:[0-5][0-9]')
         THEN epoch(arrival_time::INTERVAL)::INT END AS arrival_secs,
    CASE WHEN regexp_full_match(departure_time, '[0-9]?[0-9]:[0-5][0-9]:[0-5][0-9]')
         THEN epoch(departure_time::INTERVAL)::INT END AS departure_secs,
    edition = max(edition) OVER (PARTITION BY trip_id) AS in_force
FROM stop_times
