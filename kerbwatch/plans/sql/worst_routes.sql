-- uses: local_observations
SELECT operator, period,
    row_number() OVER (PARTITION BY operator, period
                       ORDER BY sum(delay) / count(*) DESC, route_id)::INT AS place,
    route_id, count(*) AS delays, avg(delay) / 60 AS mean_minutes
FROM local_observations WHERE delay IS NOT NULL AND is_weekday AND period <> 'other'
GROUP BY operator, period, route_id HAVING count(*) >= 30 QUALIFY place <= 10
