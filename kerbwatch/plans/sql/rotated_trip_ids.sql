-- uses: timed_calls
WITH trips AS (
    SELECT trip_id, route_id, direction_id, min(departure_secs) AS start_secs,
        list(stop_id ORDER BY stop_sequence) AS stops
    FROM scheduled_trips JOIN timed_calls USING (trip_id)
    WHERE in_force GROUP BY ALL HAVING start_secs IS NOT NULL
)
SELECT trip_id, t.route_id, start_secs, min(trip_id) OVER journey AS journey_id,
    count(*) OVER journey AS journey_trips, count(g.last_seen) OVER journey AS journey_ghosts
FROM trips t LEFT JOIN ghost_bus_candidates g USING (trip_id)
WINDOW journey AS (PARTITION BY t.route_id, direction_id, start_secs, stops)
