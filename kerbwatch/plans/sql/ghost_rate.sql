SELECT operator, spine, count(DISTINCT trip_id) AS trip_ids, max(flags) AS ghosts,
    100 * ghosts / trip_ids AS ghost_pct
FROM trip_observations o, LATERAL (
    SELECT count(*) AS flags FROM ghost_bus_candidates g
    WHERE g.operator = o.operator AND g.spine = o.spine
)
GROUP BY operator, spine
