-- uses: poll_log, expected_stops
WITH marked AS (
    SELECT *, collected_at > INTERVAL 15 MINUTE
        + lag(collected_at) OVER (PARTITION BY trip_id, route_id ORDER BY collected_at) AS resumes
    FROM poll_log
), numbered AS (
    SELECT *, count(*) FILTER (resumes)
        OVER (PARTITION BY trip_id, route_id ORDER BY collected_at) AS spell
    FROM marked
)
SELECT trip_id, route_id, operator, spine, min(collected_at) AS first_seen,
    max(collected_at) AS last_seen, max(stop_sequence) AS last_stop_sequence, expected_total_stops
FROM numbered JOIN expected_stops USING (trip_id)
GROUP BY trip_id, route_id, operator, spine, expected_total_stops, spell
HAVING last_seen + INTERVAL 15 MINUTE < (SELECT max(collected_at) FROM feed_entities)
    AND last_stop_sequence < 0.8 * expected_total_stops AND min(stop_sequence) <= 5
