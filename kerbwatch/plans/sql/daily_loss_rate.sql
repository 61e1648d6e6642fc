-- uses: trip_runs
WITH dates AS (
    SELECT operator, spine = 'legacy' AS is_legacy, service_date, count(*) AS runs,
        count(*) FILTER (status = 'lost') AS lost_runs
    FROM trip_runs WHERE status IN ('complete', 'lost') GROUP BY ALL
)
SELECT *, 100 * lost_runs / runs AS lost_pct, (
    SELECT 100 * sum(w.lost_runs) / sum(w.runs) FROM dates w
    WHERE w.operator = d.operator AND w.is_legacy = d.is_legacy
        AND w.service_date BETWEEN d.service_date - 6 AND d.service_date
) AS lost_pct_7d
FROM dates d
