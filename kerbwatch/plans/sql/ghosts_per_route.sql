-- uses: route_catalog
SELECT route_id, c.operator, c.spine, count(trip_id) AS ghosts, max(last_seen) AS latest_loss
FROM route_catalog c FULL JOIN ghost_bus_candidates USING (route_id) GROUP BY ALL
