-- uses: whole_runs
WITH driven AS (
    SELECT r.operator, r.status, first(vehicle_id ORDER BY collected_at DESC, vehicle_id) AS vehicle_id
    FROM whole_runs r JOIN vehicle_positions p USING (trip_id)
    WHERE status IN ('complete', 'lost') AND vehicle_id <> ''
        AND collected_at BETWEEN first_seen AND last_seen
    GROUP BY trip_id, service_date, r.operator, r.status
), vehicles AS (
    SELECT operator, vehicle_id, count(*) AS runs, count(*) FILTER (status = 'lost') AS lost_runs,
        sum(lost_runs) OVER fleet / sum(runs) OVER fleet AS usual
    FROM driven GROUP BY operator, vehicle_id
    WINDOW fleet AS (PARTITION BY operator)
)
SELECT operator, vehicle_id, runs, lost_runs,
    100 * lost_runs / runs AS lost_pct, 100 * usual AS fleet_lost_pct,
    sign(lost_runs - runs * usual) * sqrt(2 * abs(
        if(lost_runs = 0, 0, lost_runs * ln(lost_runs / (runs * usual)))
        + if(lost_runs = runs, 0, (runs - lost_runs) * ln((runs - lost_runs) / (runs * (1 - usual))))
    )) AS score
FROM vehicles
