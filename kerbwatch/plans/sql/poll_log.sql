-- uses: stop_sightings
SELECT * EXCLUDE (literal_delay, landed_at) FROM stop_sightings
