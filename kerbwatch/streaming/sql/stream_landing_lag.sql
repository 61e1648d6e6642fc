SELECT to_timestamp(epoch_us(landed_at) // 900000000 * 900) AS window_start,
    count(*) AS responses, count(*) FILTER (lag > 60) AS late_responses,
    avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM (
    SELECT DISTINCT snapshot_id, landed_at, (epoch_us(landed_at) - epoch_us(collected_at)) / 1e6 AS lag
    FROM feed_snapshots)
GROUP BY window_start
