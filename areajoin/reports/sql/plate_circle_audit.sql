WITH tests AS (
    SELECT id, 'circle' AS test FROM plate_circle_hits JOIN sightings USING (x, y)
    UNION ALL SELECT id, 'ring' FROM ring_hits JOIN sightings USING (x, y) WHERE kind = 'plate'
    UNION ALL SELECT id, 'both' FROM plate_circle_hits JOIN sightings USING (x, y) WHERE contained
    UNION ALL SELECT plate_id, 'assigned' FROM visitor_plate_circle_screened
)
SELECT id AS plate_id, count(*) FILTER (test = 'circle') AS in_circle, count(*) FILTER (test = 'ring') AS in_ring,
       count(*) FILTER (test = 'both') AS in_both, count(*) FILTER (test = 'assigned') AS assigned_both
FROM ring_bounds LEFT JOIN tests USING (id) WHERE kind = 'plate' GROUP BY id
