WITH edges AS (
    SELECT id AS outline, x1, y1, dx::DOUBLE AS dx, dy::DOUBLE AS dy FROM ring_sides WHERE kind = 'plate'
), pairs AS (
    SELECT id, outline, x - x1 AS px, y - y1 AS py, dx, dy FROM projects JOIN edges ON outline = plate
    UNION ALL SELECT id, outline, x - x1, y - y1, dx, dy FROM projects JOIN edges ON plate = 0 AND x IS NOT NULL
), distances AS (
    SELECT id, outline, min(sqrt(pow(px - t * dx, 2) + pow(py - t * dy, 2))) / 1e12 AS distance
    FROM (SELECT *, least(1, greatest(0, (px * dx + py * dy) / greatest(dx * dx + dy * dy, 1))) AS t FROM pairs)
    GROUP BY id, outline
), closest AS (
    SELECT id, min(outline) AS outline, arg_min(distance, outline) AS distance
    FROM (SELECT * FROM distances QUALIFY distance <= min(distance) OVER (PARTITION BY id) + 1e-9) GROUP BY id
)
SELECT id, coalesce(outline, 0) AS plate_id, plate <> 0 AS contained,
       if(distance < 1e-9, 0, distance) AS border_distance
FROM projects LEFT JOIN closest USING (id)
