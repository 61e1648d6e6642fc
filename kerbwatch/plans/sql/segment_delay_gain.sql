WITH pairs AS (
    SELECT route_id, stop_id AS from_stop_id, lead(stop_id) OVER run AS to_stop_id,
        lead(stop_sequence::BIGINT) OVER run - stop_sequence AS step,
        lead(reported_delay_seconds::BIGINT) OVER run - reported_delay_seconds AS gain
    FROM trip_observations WHERE trip_id <> ''
    WINDOW run AS (PARTITION BY trip_id, service_date ORDER BY stop_sequence, stop_id)
)
SELECT from_stop_id, to_stop_id, count(*) AS passes, count(DISTINCT route_id) AS routes,
    sum(gain)::BIGINT AS total_gain_seconds, avg(gain) AS mean_gain_seconds
FROM pairs WHERE step = 1 AND from_stop_id <> '' AND to_stop_id <> '' AND gain IS NOT NULL
GROUP BY ALL
