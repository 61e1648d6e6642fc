-- uses: afternoon_sweep_flags
SELECT * EXCLUDE (sweep_at) FROM afternoon_sweep_flags
WHERE sweep_at = TIMESTAMPTZ '2026-04-01 18:00:00+00'
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY route_id) = 1
