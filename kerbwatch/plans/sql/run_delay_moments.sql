-- uses: local_observations
WITH samples AS (
    SELECT operator, avg(delay) AS delay, first(period ORDER BY first_seen_at) AS period
    FROM local_observations WHERE delay IS NOT NULL AND trip_id <> '' AND is_weekday
    GROUP BY operator, trip_id, service_date
), sides AS (
    SELECT period, CASE WHEN operator = 'Brackwell' THEN delay END AS subject,
        CASE WHEN operator = 'Aldervane' THEN delay END AS base
    FROM (SELECT unnest(['morning', 'evening', 'other']) AS period) LEFT JOIN samples USING (period)
)
SELECT period, count(subject) AS subject_runs, count(base) AS base_runs,
    avg(subject) AS subject_mean, avg(base) AS base_mean,
    var_samp(subject) / subject_runs AS subject_error, var_samp(base) / base_runs AS base_error
FROM sides GROUP BY period
