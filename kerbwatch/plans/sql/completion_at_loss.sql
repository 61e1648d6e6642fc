WITH flags AS (
    SELECT *, CASE WHEN expected_total_stops > 0
                   THEN 100.0 * last_stop_sequence / expected_total_stops END AS done
    FROM ghost_bus_candidates
)
SELECT operator, spine, count(*) AS ghosts, avg(done) AS mean_completion_pct,
    min(done) AS min_completion_pct, max(done) AS max_completion_pct
FROM flags GROUP BY ALL
