WITH ids AS (
    SELECT operator, spine, trip_id, count(DISTINCT service_date) AS dates
    FROM trip_observations GROUP BY ALL
)
SELECT operator, spine, count(*) AS trip_ids, count(*) FILTER (dates >= 2) AS reused_ids,
    100 * reused_ids / trip_ids AS reuse_pct
FROM ids GROUP BY operator, spine
