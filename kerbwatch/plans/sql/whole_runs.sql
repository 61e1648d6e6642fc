-- uses: expected_stops
WITH stops AS (
    SELECT *, first_seen_at - lag(first_seen_at) OVER (PARTITION BY trip_id ORDER BY first_seen_at)
        AS pause
    FROM trip_observations WHERE trip_id <> ''
), dated AS (
    SELECT * EXCLUDE (service_date),
        max(first_seen_at) FILTER (pause IS NULL OR pause > INTERVAL 3 HOUR)
            OVER (PARTITION BY trip_id ORDER BY first_seen_at) AS set_off
    FROM stops
), runs AS (
    SELECT trip_id, (timezone('UTC', set_off) - INTERVAL 4 HOUR)::DATE AS service_date,
        first(COLUMNS(['route_id', 'operator', 'spine', 'direction_id'])
              ORDER BY stop_sequence, stop_id, reported_delay_seconds NULLS FIRST,
                  route_id, operator, spine, direction_id NULLS FIRST),
        min(stop_sequence) AS first_sequence, max(stop_sequence) AS last_sequence,
        min(first_seen_at) AS first_seen, max(last_seen_at) AS last_seen,
        avg(100 * (reported_delay_seconds BETWEEN -60 AND 359)::INT) AS on_time_pct
    FROM dated GROUP BY trip_id, service_date
)
SELECT runs.*,
    CASE WHEN expected_total_stops IS NULL THEN 'unscheduled'
         WHEN last_sequence >= 0.8 * expected_total_stops THEN 'complete'
         WHEN last_seen >= TIMESTAMPTZ '2026-04-01 17:45:00+00' THEN 'open'
         WHEN first_sequence > 5 THEN 'joined_late' ELSE 'lost' END AS status
FROM runs LEFT JOIN expected_stops USING (trip_id)
