SELECT g.trip_id, g.route_id, g.operator, max(stop_sequence) AS final_sequence,
    max(last_seen_at) AS final_seen,
    CASE WHEN final_seen IS NULL THEN 'no_data'
         WHEN final_sequence >= 0.8 * expected_total_stops THEN 'completed'
         WHEN final_seen > last_seen THEN 'resumed' ELSE 'gone' END AS outcome
FROM ghost_bus_candidates g
LEFT JOIN trip_observations o ON o.trip_id = g.trip_id
    AND first_seen_at BETWEEN first_seen AND first_seen + INTERVAL 3 HOUR
GROUP BY g.trip_id, g.route_id, g.operator, expected_total_stops, last_seen
