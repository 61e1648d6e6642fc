-- uses: daytime_calls
WITH gaps AS (
    SELECT route_id, served, planned - lag(planned) OVER (queue ORDER BY planned) AS planned_gap,
        served - lag(served) OVER (queue ORDER BY served) AS real_gap
    FROM daytime_calls WINDOW queue AS (PARTITION BY route_id, direction_id, stop_id, service_date)
)
SELECT route_id, count(*) AS calls, count(served) AS served_calls,
    sum(planned_gap ** 2) / nullif(120 * sum(planned_gap), 0) AS planned_wait,
    sum(real_gap ** 2) / nullif(120 * sum(real_gap), 0) AS real_wait,
    real_wait - planned_wait AS excess_wait
FROM gaps GROUP BY route_id
