WITH listings AS (
    SELECT trip_update.trip.trip_id AS trip_id, collected_at,
        min(trip_update.trip.route_id) AS route_id
    FROM feed_entities
    WHERE trip_update.trip.trip_id <> ''
        AND trip_update.trip.route_id IN (SELECT route_id FROM route_lists)
    GROUP BY ALL
)
SELECT * FROM listings l WHERE NOT EXISTS (
    SELECT 1 FROM feed_entities e
    WHERE e.vehicle.trip.trip_id = l.trip_id AND e.collected_at
        BETWEEN l.collected_at - INTERVAL 2 MINUTE AND l.collected_at + INTERVAL 2 MINUTE
)
