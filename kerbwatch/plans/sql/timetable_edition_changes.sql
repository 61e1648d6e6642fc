-- uses: timed_calls, expected_stops
WITH visits AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id, edition, stop_id ORDER BY stop_sequence)
        AS visit
    FROM timed_calls
), steps AS (
    SELECT trip_id, edition, lag(edition) OVER trip AS previous_edition,
        lag(count(*)) OVER trip AS previous_calls
    FROM stop_times GROUP BY trip_id, edition
    WINDOW trip AS (PARTITION BY trip_id ORDER BY edition)
)
SELECT s.trip_id, s.edition, previous_edition, count(was.visit) AS kept_calls,
    count(*) - kept_calls AS added_calls, max(previous_calls) - kept_calls AS removed_calls,
    count(*) FILTER (now.arrival_secs <> was.arrival_secs) AS retimed_calls,
    max(abs(now.arrival_secs - was.arrival_secs)) AS max_shift_secs,
    max(now.stop_sequence) < 0.8 * max(expected_total_stops) AS finish_looks_lost
FROM steps s JOIN expected_stops USING (trip_id) JOIN visits now USING (trip_id, edition)
LEFT JOIN visits was ON was.trip_id = s.trip_id AND was.edition = previous_edition
    AND was.stop_id = now.stop_id AND was.visit = now.visit
WHERE previous_edition IS NOT NULL GROUP BY s.trip_id, s.edition, previous_edition
