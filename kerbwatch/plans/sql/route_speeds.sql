-- uses: usable_positions
WITH fixes AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY collected_at) AS n
    FROM usable_positions WHERE vehicle_id <> ''
), pairs AS (
    SELECT a.route_id, hour(timezone('Europe/Dublin', a.collected_at))::INT AS local_hour,
        (epoch_us(b.collected_at) - epoch_us(a.collected_at)) / 1e6 AS secs,
        12742000 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2
            + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS metres
    FROM fixes a JOIN fixes b ON b.vehicle_id = a.vehicle_id AND b.n = a.n + 1
    WHERE b.trip_id = a.trip_id AND b.route_id = a.route_id
)
SELECT route_id, local_hour, count(*) AS legs, sum(metres) / 1000 AS km, sum(secs) / 3600 AS hours,
    3.6 * sum(metres) / sum(secs) AS speed_kmh
FROM pairs WHERE secs <= 180 AND 3.6 * metres / secs <= 120 GROUP BY ALL
