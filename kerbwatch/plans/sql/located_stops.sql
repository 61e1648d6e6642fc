SELECT stop_id, radians(stop_lat) AS lat, radians(stop_lon) AS lon FROM bus_stops
WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat <> 0 OR stop_lon <> 0)
