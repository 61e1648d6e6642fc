-- uses: rebuild_positions
SELECT * FROM vehicle_positions
UNION ALL
SELECT * FROM rebuild_positions ANTI JOIN vehicle_positions USING (vehicle_id, collected_at)
