-- uses: timed_calls
WITH matches AS (
    SELECT operator, service_date, coalesce(reported_delay_seconds, 0)::BIGINT AS reported,
        actual_arrival_secs - arrival_secs + 43200
            - epoch(timezone('Europe/Dublin', service_date + INTERVAL 12 HOUR))::BIGINT AS computed
    FROM trip_observations JOIN timed_calls USING (trip_id, stop_id, stop_sequence)
    WHERE in_force AND arrival_secs IS NOT NULL AND actual_arrival_secs BETWEEN 0 AND 253402300799
)
SELECT operator, service_date, count(*) AS compared,
    count(*) FILTER (abs(computed - reported) <= 60) AS agreeing,
    list(computed ORDER BY computed)[(compared + 1) // 2] AS median_computed,
    list(reported ORDER BY reported)[(compared + 1) // 2] AS median_reported
FROM matches GROUP BY operator, service_date
