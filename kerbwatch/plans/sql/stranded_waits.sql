-- uses: whole_runs
SELECT trip_id, service_date, route_id, direction_id, first_seen,
    first_value(if(status = 'complete', trip_id, NULL) IGNORE NULLS) OVER later AS next_trip_id,
    epoch_us(min(first_seen) FILTER (status = 'complete') OVER later - first_seen) / 6e7
        AS wait_minutes
FROM whole_runs
WINDOW later AS (
    PARTITION BY service_date, route_id, direction_id ORDER BY first_seen, trip_id
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY status = 'lost'
