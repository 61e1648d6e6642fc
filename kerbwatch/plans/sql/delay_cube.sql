-- uses: local_observations
SELECT operator, spine, if(is_weekday, 'weekday', 'weekend') AS day_type, local_hour,
    count(*) AS delays, avg(delay) AS mean_seconds,
    list_sort(list(delay))[(delays + 1) // 2] AS median_seconds,
    list_sort(list(delay))[(9 * delays + 9) // 10] AS p90_seconds
FROM local_observations WHERE delay IS NOT NULL
GROUP BY CUBE (operator, spine, day_type, local_hour)
HAVING count(*) > 0
