-- uses: poll_log
WITH kept AS (
    SELECT *, reported_delay_seconds AS delay FROM poll_log WHERE delay IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, entity_pos ORDER BY stop_pos DESC) = 1
), windowed AS (
    SELECT *, to_timestamp(900 * (epoch_us(collected_at) // 900000000 - unnest([0, 1, 2, 3])))
        AS window_start
    FROM kept
)
SELECT route_id, window_start, operator, count(*) AS readings,
    count(*) FILTER (delay >= 360) AS late_readings, avg(delay) AS mean_seconds,
    max(delay) AS max_seconds
FROM windowed GROUP BY ALL
