-- uses: trip_runs
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY route_id, direction_id, service_date
                           ORDER BY first_seen, trip_id)
        - row_number() OVER (PARTITION BY route_id, direction_id, service_date, status
                             ORDER BY first_seen, trip_id) AS streak
    FROM trip_runs
)
SELECT first(trip_id ORDER BY first_seen, trip_id) AS first_trip_id,
    service_date, route_id, direction_id, count(*) AS lost_runs,
    list(trip_id ORDER BY first_seen, trip_id) AS trip_ids,
    min(first_seen) AS started_at, max(last_seen) AS ended_at
FROM numbered WHERE status = 'lost'
GROUP BY service_date, route_id, direction_id, streak HAVING count(*) >= 3
