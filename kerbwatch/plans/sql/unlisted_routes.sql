-- uses: distinct_entities
WITH mentions AS (
    SELECT coalesce(trip_update.trip.route_id, '') AS route_id, true AS in_update, collected_at
    FROM distinct_entities WHERE trip_update IS NOT NULL
    UNION ALL
    SELECT coalesce(vehicle.trip.route_id, ''), false, collected_at
    FROM distinct_entities WHERE vehicle IS NOT NULL
), spellings AS (
    SELECT route_id, bool_or(listed) AS listed,
        translate(regexp_replace(route_id, '^ +| +$', '', 'g'),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM (SELECT route_id, true AS listed FROM route_lists UNION SELECT route_id, false FROM mentions)
    GROUP BY route_id
)
SELECT route_id, count(*) FILTER (in_update) AS trip_updates,
    count(*) FILTER (NOT in_update) AS vehicle_reports,
    min(collected_at) AS first_seen, max(collected_at) AS last_seen,
    (SELECT min(o.route_id) FROM spellings o WHERE o.listed AND o.loose = s.loose) AS near_match
FROM mentions JOIN spellings s USING (route_id)
WHERE NOT listed GROUP BY route_id, loose
