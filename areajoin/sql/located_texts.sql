-- Every position with the lowest plate and the lowest cycle that contain it.
SELECT lng, lat, x, y, fx, fy, min(id) FILTER (kind = 'plate') AS plate, min(key) FILTER (kind = 'cycle') AS in_cycle
FROM position_texts LEFT JOIN ring_hits USING (x, y) GROUP BY ALL
