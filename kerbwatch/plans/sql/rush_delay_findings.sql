-- uses: local_observations
SELECT operator,
    count(delay) FILTER (period = 'morning') AS morning_delays,
    avg(delay) FILTER (period = 'morning') / 60 AS morning_minutes,
    count(delay) FILTER (period = 'evening') AS evening_delays,
    avg(delay) FILTER (period = 'evening') / 60 AS evening_minutes
FROM local_observations
WHERE is_weekday AND service_date BETWEEN DATE '2026-03-24' AND DATE '2026-03-31'
GROUP BY operator
