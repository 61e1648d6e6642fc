-- uses: poll_log
WITH kept AS (
    SELECT *, reported_delay_seconds::BIGINT AS delay FROM poll_log
    WHERE reported_delay_seconds IS NOT NULL AND trip_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, stop_id, stop_sequence, service_date, collected_at
        ORDER BY snapshot_id DESC, entity_pos DESC, stop_pos DESC) = 1
), compared AS (
    SELECT *, delay <> lag(delay) OVER (
        PARTITION BY trip_id, stop_id, stop_sequence, service_date ORDER BY collected_at) AS revised
    FROM kept
), drifts AS (
    SELECT first(route_id ORDER BY collected_at) AS route_id, count(*) FILTER (revised) AS changes,
        last(delay ORDER BY collected_at) - first(delay ORDER BY collected_at) AS drift
    FROM compared GROUP BY trip_id, stop_id, stop_sequence, service_date HAVING count(*) >= 2
)
SELECT route_id, count(*) AS calls, sum(changes)::BIGINT AS revisions, avg(drift) AS mean_drift,
    avg(abs(drift)) AS mean_abs_drift
FROM drifts GROUP BY route_id
