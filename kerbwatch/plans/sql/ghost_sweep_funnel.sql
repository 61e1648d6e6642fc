-- uses: expected_stops
WITH stops AS (
    SELECT *, first_seen_at > TIMESTAMPTZ '2026-04-01 15:00:00+00' AS recent,
        recent AND last_seen_at < TIMESTAMPTZ '2026-04-01 17:45:00+00' AS silent
    FROM trip_observations WHERE service_date = DATE '2026-04-01'
), trips AS (
    SELECT route_id, trip_id, bool_or(recent) AS any_recent, bool_or(silent) AS any_silent,
        min(stop_sequence) FILTER (silent) <= 5 AS began, max(stop_sequence) FILTER (silent) AS reached
    FROM stops GROUP BY route_id, trip_id
)
SELECT route_id, count(*) AS seen_today,
    count(*) FILTER (any_recent) AS in_lookback,
    count(*) FILTER (any_silent) AS with_silent_stops,
    count(*) FILTER (began) AS from_origin,
    count(expected_total_stops) FILTER (began) AS timetabled,
    count(*) FILTER (began AND reached < 0.8 * expected_total_stops) AS unfinished,
    count(*) FILTER (began AND reached < 0.8 * expected_total_stops
        AND trip_id NOT IN (SELECT trip_id FROM ghost_bus_candidates)) AS never_flagged
FROM trips LEFT JOIN expected_stops USING (trip_id)
GROUP BY route_id
