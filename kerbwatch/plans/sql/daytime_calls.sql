-- uses: planned_runs, timed_calls
SELECT p.route_id, p.direction_id, stop_id, service_date, arrival_secs::DOUBLE AS planned,
    CASE WHEN o.operator IS NOT NULL THEN planned + coalesce(reported_delay_seconds, 0) END AS served
FROM planned_runs p JOIN timed_calls USING (trip_id)
LEFT JOIN trip_observations o USING (trip_id, stop_id, stop_sequence, service_date)
WHERE in_force AND arrival_secs >= 21600 AND arrival_secs < 82800
    AND service_date < DATE '2026-04-01' AND p.route_id IN (SELECT route_id FROM route_lists)
