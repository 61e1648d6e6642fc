SELECT * FROM vehicle_positions WHERE collected_at > TIMESTAMPTZ '2026-04-01 12:00:00+00'
