-- uses: trip_runs
WITH per_threshold AS (
    SELECT *, unnest([50, 60, 70, 80, 90]) AS threshold_pct FROM trip_runs
    WHERE total_stops IS NOT NULL AND last_seen < TIMESTAMPTZ '2026-04-01 17:45:00+00'
), per_setting AS (
    SELECT *, unnest([1, 3, 5, 10]) AS max_first_stop FROM per_threshold
)
SELECT operator, threshold_pct, max_first_stop,
    count(*) FILTER (first_sequence <= max_first_stop) AS runs,
    count(*) FILTER (first_sequence <= max_first_stop
                     AND 100 * last_sequence::BIGINT < threshold_pct * total_stops) AS lost_runs,
    100 * lost_runs / nullif(runs, 0) AS lost_pct
FROM per_setting GROUP BY operator, threshold_pct, max_first_stop
