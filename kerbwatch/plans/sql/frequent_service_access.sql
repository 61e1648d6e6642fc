-- uses: daytime_calls, located_stops
WITH days AS (
    SELECT stop_id, service_date, lat, lon
    FROM located_stops, (SELECT DISTINCT service_date FROM daytime_calls)
), times AS (
    SELECT stop_id, service_date, unnest([false, true]) AS is_real, unnest([planned, served]) AS t
    FROM daytime_calls
    UNION ALL
    SELECT stop_id, service_date, unnest([false, false, true, true]),
        unnest([25200, 68400, 25200, 68400])
    FROM days
), gaps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY stop_id, service_date, is_real ORDER BY t) AS gap
    FROM times WHERE t BETWEEN 25200 AND 68400
), longest AS (
    SELECT days.*, max(gap) FILTER (NOT is_real)::INT AS planned_gap,
        max(gap) FILTER (is_real)::INT AS real_gap
    FROM days JOIN gaps USING (stop_id, service_date) GROUP BY ALL
)
SELECT a.stop_id, service_date, a.planned_gap, a.real_gap,
    min(b.planned_gap) AS near_planned_gap, min(b.real_gap) AS near_real_gap,
    CASE WHEN near_planned_gap <= 600 THEN 10 WHEN near_planned_gap <= 900 THEN 15 END
        AS planned_tier,
    CASE WHEN near_real_gap <= 600 THEN 10 WHEN near_real_gap <= 900 THEN 15 END AS real_tier
FROM longest a JOIN longest b USING (service_date)
WHERE 2 * 6371000 * asin(least(1, sqrt(
    sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 400
GROUP BY a.stop_id, service_date, a.planned_gap, a.real_gap
