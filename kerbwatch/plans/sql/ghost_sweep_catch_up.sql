-- uses: afternoon_sweep_flags
SELECT * FROM afternoon_sweep_flags ANTI JOIN ghost_bus_candidates USING (trip_id)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY sweep_at, route_id) = 1
