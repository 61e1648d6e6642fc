-- uses: ghost_candidates
SELECT * FROM ghost_candidates ANTI JOIN ghost_bus_candidates USING (trip_id)
