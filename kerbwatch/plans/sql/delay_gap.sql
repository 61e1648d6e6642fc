-- uses: local_observations
WITH cells AS (
    SELECT cohort, unnest(['morning', 'evening', 'other']) AS period
    FROM (SELECT unnest(['all', 'legacy']) AS cohort)
)
SELECT cohort, c.period, avg(delay) FILTER (operator = 'Brackwell') / 60 AS subject_minutes,
    avg(delay) FILTER (operator = 'Aldervane') / 60 AS base_minutes,
    100 * (subject_minutes / nullif(base_minutes, 0) - 1) AS gap_pct
FROM cells c LEFT JOIN local_observations o ON o.period = c.period
    AND (cohort = 'all' OR spine = 'legacy')
    AND is_weekday AND service_date BETWEEN DATE '2026-03-24' AND DATE '2026-03-31'
GROUP BY cohort, c.period
