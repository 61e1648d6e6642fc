-- uses: planned_runs, timed_calls, route_catalog
WITH planned AS (
    SELECT trip_id, service_date, route_id, operator, spine,
        timezone('Europe/Dublin', service_date + INTERVAL 12 HOUR)
            + to_seconds(min(departure_secs) - 43200) AS starts_at
    FROM planned_runs JOIN route_catalog USING (route_id) JOIN timed_calls USING (trip_id)
    WHERE in_force GROUP BY trip_id, service_date, route_id, operator, spine
)
SELECT *, (
    SELECT max(stop_sequence) FROM trip_observations o
    WHERE o.trip_id = p.trip_id
        AND first_seen_at BETWEEN starts_at - INTERVAL 1 HOUR AND starts_at + INTERVAL 4 HOUR
) AS reached
FROM planned p
WHERE starts_at BETWEEN TIMESTAMPTZ '2026-03-24 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 14:00:00+00'
