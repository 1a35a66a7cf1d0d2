WITH assigned AS (
    SELECT cycle_name, center_distance, in_circle, in_cycle, h.key IS NOT NULL AS in_ring
    FROM estimates e JOIN nearest_cycles USING (x, y) JOIN located_texts USING (lng, lat, x, y)
    LEFT JOIN ring_hits h ON h.kind = 'cycle' AND h.key = cycle_name AND h.x = e.x AND h.y = e.y
    WHERE cycle_rank = 1
)
SELECT cycle_name, count(*) AS estimates, count(*) FILTER (in_ring) AS in_outline,
       count(*) FILTER (NOT in_ring AND in_cycle IS NOT NULL) AS in_other_outline,
       count(*) FILTER (NOT in_circle) AS beyond_circle, max(center_distance)::DOUBLE AS farthest
FROM assigned GROUP BY cycle_name
