-- uses: stop_losses
SELECT stop_id, row_number() OVER (ORDER BY lost_runs DESC, stop_id)::INT AS place,
    lost_runs, runs, 100 * lost_runs / runs AS lost_pct, stop_name, stop_lat, stop_lon
FROM stop_losses LEFT JOIN bus_stops USING (stop_id)
WHERE lost_runs > 0 QUALIFY place <= 50
