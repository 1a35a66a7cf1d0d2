-- The sighted positions that each plate's bounding circle holds, and whether its ring contains them too.
WITH near AS MATERIALIZED (
    SELECT id, x, y, fx - center_lng AS dx, fy - center_lat AS dy, radius
    FROM (SELECT DISTINCT x, y, fx, fy FROM sightings) JOIN ring_bounds
      ON fx BETWEEN center_lng - 2 * radius - 0.01 AND center_lng + 2 * radius + 0.01
    WHERE kind = 'plate'
)
SELECT id, x, y, kind IS NOT NULL AS contained
FROM near LEFT JOIN (SELECT * FROM ring_hits WHERE kind = 'plate') USING (id, x, y)
WHERE sqrt(dx * dx + dy * dy)::FLOAT <= radius
