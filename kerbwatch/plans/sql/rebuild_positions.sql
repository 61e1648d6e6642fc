-- uses: vehicle_reports
SELECT * EXCLUDE (landing_order)
    REPLACE (coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude)
FROM vehicle_reports
QUALIFY row_number() OVER (PARTITION BY vehicle_id, collected_at ORDER BY landing_order) = 1
