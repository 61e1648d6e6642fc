SELECT coalesce(operator, 'All') AS operator, grouping(operator) = 1 AS is_total,
    count(*) AS observations, count(DISTINCT route_id) AS routes, count(DISTINCT trip_id) AS trips,
    count(DISTINCT service_date) AS service_days,
    min(service_date) AS first_date, max(service_date) AS last_date
FROM trip_observations o GROUP BY ROLLUP (o.operator)
