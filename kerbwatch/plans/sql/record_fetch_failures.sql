WITH responses AS (
    SELECT DISTINCT snapshot_id, feed, collected_at, http_status,
        CASE WHEN http_status IS NULL THEN 'timeout'
             WHEN http_status BETWEEN 400 AND 599 THEN 'status'
             WHEN payload IS NULL THEN 'no_body' END AS reason
    FROM feed_snapshots
), fetched AS (SELECT feed, collected_at FROM responses WHERE reason IS NULL)
SELECT *,
    NOT EXISTS (FROM fetched f WHERE f.feed = r.feed AND f.collected_at = r.collected_at)
        AS poll_lost,
    (SELECT min(f.collected_at) FROM fetched f
     WHERE f.feed = r.feed AND f.collected_at > r.collected_at) AS next_fetched_at
FROM responses r WHERE reason IS NOT NULL
