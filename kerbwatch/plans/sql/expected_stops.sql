SELECT trip_id, max(calls)::INT AS expected_total_stops
FROM (SELECT trip_id, count(*) AS calls FROM stop_times GROUP BY trip_id, edition)
GROUP BY trip_id
