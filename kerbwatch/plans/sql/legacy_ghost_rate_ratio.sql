WITH trips AS (
    SELECT count(DISTINCT trip_id) FILTER (operator = 'Brackwell') AS n,
        count(DISTINCT trip_id) FILTER (operator = 'Aldervane') AS m
    FROM trip_observations WHERE spine = 'legacy'
), flags AS (
    SELECT count(*) FILTER (operator = 'Brackwell') AS a,
        count(*) FILTER (operator = 'Aldervane') AS b
    FROM ghost_bus_candidates WHERE spine = 'legacy'
), ratio AS (
    SELECT *, CASE WHEN least(n, m, b) > 0 THEN (a / n) / (b / m) END AS r,
        CASE WHEN least(n, m, a, b) > 0 THEN (1 / a - 1 / n) + (1 / b - 1 / m) END AS v,
        CASE WHEN v >= 0 THEN exp(1.96 * sqrt(v)) END AS margin
    FROM trips POSITIONAL JOIN flags
)
SELECT n AS subject_trips, a AS subject_ghosts, m AS base_trips, b AS base_ghosts,
    r AS rate_ratio, r / margin AS ratio_low, r * margin AS ratio_high
FROM ratio
