-- uses: usable_positions
WITH near AS (
    SELECT p.*, collected_at > last_seen AS is_later
    FROM ghost_bus_candidates JOIN usable_positions p USING (trip_id)
    WHERE collected_at BETWEEN last_seen - INTERVAL 15 MINUTE AND last_seen + INTERVAL 15 MINUTE
), anchors AS (
    SELECT * FROM near WHERE NOT is_later
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY collected_at DESC, vehicle_id) = 1
)
SELECT a.trip_id, a.vehicle_id, a.collected_at AS anchor_at, a.latitude, a.longitude,
    count(b.trip_id) AS later_positions,
    max(12742000 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2
        + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)))) FILTER (b.is_later)
        AS moved_metres,
    CASE WHEN later_positions = 0 THEN 'dark'
         WHEN moved_metres > 200 THEN 'moving' ELSE 'standing' END AS verdict
FROM anchors a LEFT JOIN near b ON b.trip_id = a.trip_id AND b.is_later
GROUP BY a.trip_id, a.vehicle_id, a.collected_at, a.latitude, a.longitude
