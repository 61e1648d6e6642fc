-- uses: due_runs, timed_calls
WITH distances AS (
    SELECT trip_id, service_date, operator, spine, max(shape_dist_traveled) AS planned,
        coalesce(max(shape_dist_traveled) FILTER (stop_sequence <= reached), 0) AS covered
    FROM due_runs JOIN timed_calls USING (trip_id)
    WHERE in_force AND isfinite(shape_dist_traveled) AND shape_dist_traveled >= 0
    GROUP BY ALL
)
SELECT operator, spine, service_date, count(*) AS runs, sum(planned) / 1000 AS planned_km,
    sum(planned - covered) / 1000 AS lost_km, 100 * lost_km / nullif(planned_km, 0) AS lost_pct
FROM distances GROUP BY operator, spine, service_date
