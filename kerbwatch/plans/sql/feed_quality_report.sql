WITH once AS (
    SELECT *, count(*) OVER copies AS deliveries, nullif(e.trip_update.trip.trip_id, '') AS trip_id,
        nullif(e.vehicle.vehicle.id, '') AS vehicle_id
    FROM feed_entities e
    WINDOW copies AS (PARTITION BY snapshot_id, entity_pos)
    QUALIFY row_number() OVER copies = 1
), shared AS (
    SELECT *, count(trip_id) OVER (PARTITION BY collected_at, trip_id) AS same_trip,
        count(vehicle_id) OVER (PARTITION BY collected_at, vehicle_id) AS same_vehicle
    FROM once
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', collected_at))) AS hour_start,
    count(*) AS entities, sum(deliveries - 1)::BIGINT AS repeats,
    count(*) FILTER (landed_at > collected_at + INTERVAL 60 SECOND) AS late,
    count(trip_update) FILTER (trip_id IS NULL) AS no_trip_id,
    count(trip_update) FILTER (coalesce(len(trip_update.stop_time_update), 0) = 0) AS no_stops,
    count(vehicle) FILTER (vehicle_id IS NULL) AS no_vehicle_id,
    count(vehicle) FILTER (vehicle.position.latitude IS NULL OR vehicle.position.longitude IS NULL)
        AS no_position,
    count(*) FILTER (same_trip > 1) AS clashing_trips,
    count(*) FILTER (same_vehicle > 1) AS clashing_vehicles
FROM shared GROUP BY hour_start
