-- uses: distinct_entities, route_catalog
SELECT coalesce(e.vehicle.vehicle.id, '') AS vehicle_id,
    coalesce(e.vehicle.trip.trip_id, '') AS trip_id, c.route_id, operator, spine,
    e.vehicle.position.latitude::DOUBLE AS latitude,
    e.vehicle.position.longitude::DOUBLE AS longitude, collected_at,
    row_number() OVER (ORDER BY landed_at, snapshot_id, entity_pos) AS landing_order
FROM distinct_entities e
JOIN route_catalog c ON c.route_id = coalesce(e.vehicle.trip.route_id, '')
WHERE e.vehicle IS NOT NULL
