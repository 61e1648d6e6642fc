WITH entries AS (
    SELECT * FROM route_lists
    QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY list_no DESC) = 1
), owned AS (
    SELECT route_id, coalesce(spine, 'legacy') AS spine,
        coalesce(e.agency_id, (
            SELECT min(a.agency_id) FROM agencies a WHERE starts_with(e.route_id, a.route_prefix)
        ), '') AS agency_id
    FROM entries e
)
SELECT route_id, spine, agency_id, coalesce(operator, 'Unknown') AS operator
FROM owned LEFT JOIN agencies USING (agency_id)
