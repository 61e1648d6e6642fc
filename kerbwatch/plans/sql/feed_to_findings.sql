-- uses: rebuild_observations, ghost_sweep_backfill
WITH hourly AS (
    SELECT *, CASE WHEN isodow(service_date) <= 5
                   THEN hour(timezone('Europe/Dublin', first_seen_at)) END AS weekday_hour
    FROM rebuild_observations
), seen AS (
    SELECT operator, count(*) AS observations, count(DISTINCT trip_id) AS trips,
        avg(reported_delay_seconds) FILTER (weekday_hour BETWEEN 7 AND 9) / 60 AS morning_minutes,
        avg(reported_delay_seconds) FILTER (weekday_hour BETWEEN 16 AND 18) / 60 AS evening_minutes,
        count(DISTINCT trip_id) FILTER (spine = 'legacy') AS legacy_trips
    FROM hourly GROUP BY operator
), flagged AS (
    SELECT operator, count(*) AS flags, count(*) FILTER (spine = 'legacy') AS legacy_flags,
        avg(100.0 * last_stop_sequence / expected_total_stops) AS completion_pct
    FROM ghost_sweep_backfill GROUP BY operator
)
SELECT seen.* EXCLUDE (legacy_trips), coalesce(flags, 0) AS ghosts, completion_pct,
    100 * coalesce(legacy_flags, 0) / nullif(legacy_trips, 0) AS legacy_ghost_pct
FROM seen LEFT JOIN flagged USING (operator)
