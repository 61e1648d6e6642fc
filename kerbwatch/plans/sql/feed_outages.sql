WITH polls AS (
    SELECT 'trip_updates' AS feed, collected_at FROM feed_entities WHERE trip_update IS NOT NULL
    UNION
    SELECT 'vehicles', collected_at FROM feed_entities WHERE vehicle IS NOT NULL
), gaps AS (
    SELECT feed, collected_at AS gap_start,
        lead(collected_at) OVER (PARTITION BY feed ORDER BY collected_at) AS gap_end
    FROM polls
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start) + 30000000) // 60000000 - 1 AS missed_polls
FROM gaps WHERE gap_end > gap_start + INTERVAL 90 SECOND
