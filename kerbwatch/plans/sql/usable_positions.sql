SELECT *, radians(latitude) AS lat, radians(longitude) AS lon FROM vehicle_positions
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
