-- uses: trip_runs
SELECT stop_id,
    count(DISTINCT (trip_id, service_date)) FILTER (status = 'lost' AND last_stop_id = stop_id)
        AS lost_runs,
    count(DISTINCT (trip_id, service_date)) AS runs
FROM trip_observations JOIN trip_runs USING (trip_id, service_date)
WHERE stop_id <> '' GROUP BY stop_id
