SELECT DISTINCT * FROM (
    SELECT trip_id, route_id, direction_id, unnest(service_dates) AS service_date FROM scheduled_trips
)
WHERE service_date IS NOT NULL
