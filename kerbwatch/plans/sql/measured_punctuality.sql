-- uses: local_observations
SELECT operator, spine, service_date, count(*) FILTER (delay < -60) AS early,
    count(*) FILTER (delay BETWEEN -60 AND 359) AS on_time, count(*) FILTER (delay >= 360) AS late,
    count(*) FILTER (delay IS NULL) AS unreported,
    100 * on_time / nullif(count(delay), 0) AS on_time_pct,
    100 * (on_time + unreported) / count(*) AS on_time_pct_upper
FROM local_observations GROUP BY operator, spine, service_date
