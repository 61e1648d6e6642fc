-- uses: vehicle_reports
SELECT * EXCLUDE (landing_order) FROM vehicle_reports
WHERE vehicle_id <> '' AND abs(latitude) <= 90 AND abs(longitude) <= 180
    AND (latitude <> 0 OR longitude <> 0)
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY collected_at DESC, landing_order) = 1
    AND collected_at + INTERVAL 6 HOUR > (SELECT max(collected_at) FROM feed_entities)
