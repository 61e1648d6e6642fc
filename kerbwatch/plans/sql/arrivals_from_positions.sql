-- uses: usable_positions, located_stops, timed_calls
WITH pairs AS (
    SELECT trip_id, (timezone('UTC', collected_at) - INTERVAL 4 HOUR)::DATE AS service_date,
        stop_sequence, stop_id, collected_at AS passed_at, vehicle_id,
        round(12742000 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2
            + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))))::INT AS metres
    FROM usable_positions a JOIN timed_calls USING (trip_id) JOIN located_stops b USING (stop_id)
    WHERE in_force
)
SELECT * FROM pairs WHERE metres <= 150
QUALIFY row_number() OVER (PARTITION BY trip_id, service_date, stop_sequence
                           ORDER BY metres, passed_at, vehicle_id) = 1
