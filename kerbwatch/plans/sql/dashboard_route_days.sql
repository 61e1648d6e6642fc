-- uses: route_catalog
WITH facts AS (
    SELECT route_id, service_date, trip_id, reported_delay_seconds AS delay FROM trip_observations
    UNION ALL
    SELECT route_id, timezone('UTC', last_seen)::DATE, NULL, NULL FROM ghost_bus_candidates
)
SELECT route_id, service_date, operator, spine, count(trip_id) AS observations,
    count(DISTINCT trip_id) AS trips, count(delay) AS delays,
    coalesce(sum(delay), 0)::BIGINT AS delay_seconds, avg(delay) / 60 AS mean_minutes,
    count(*) FILTER (trip_id IS NULL) AS ghosts
FROM facts LEFT JOIN route_catalog USING (route_id) GROUP BY ALL
