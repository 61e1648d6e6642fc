-- uses: distinct_entities, route_catalog
WITH stops AS (
    SELECT snapshot_id, entity_pos, collected_at, landed_at,
        coalesce(trip_update.trip.trip_id, '') AS trip_id,
        coalesce(trip_update.trip.route_id, '') AS route_id,
        nullif(trip_update.trip.direction_id, 0) AS direction_id,
        unnest(trip_update.stop_time_update) AS stop,
        (generate_subscripts(trip_update.stop_time_update, 1) - 1)::INT AS stop_pos
    FROM distinct_entities
), timed AS (
    SELECT *, coalesce(nullif(stop.arrival.time, 0), nullif(stop.departure.time, 0)) AS secs
    FROM stops WHERE stop IS NOT NULL
)
SELECT snapshot_id, entity_pos, stop_pos, collected_at, trip_id, route_id,
    coalesce(stop.stop_id, '') AS stop_id,
    coalesce(stop.stop_sequence, 0) AS stop_sequence,
    CASE WHEN secs BETWEEN 0 AND 253402300799 THEN make_timestamp((secs - 14400) * 1000000)::DATE
         ELSE timezone('UTC', collected_at)::DATE END AS service_date,
    operator, direction_id, secs AS scheduled_arrival_secs,
    nullif(stop.arrival.time, 0) AS actual_arrival_secs,
    nullif(stop.departure.time, 0) AS actual_departure_secs,
    coalesce(nullif(stop.arrival.delay, 0), nullif(stop.departure.delay, 0))
        AS reported_delay_seconds,
    spine, coalesce(stop.arrival.delay, stop.departure.delay) AS literal_delay, landed_at
FROM timed JOIN route_catalog USING (route_id)
