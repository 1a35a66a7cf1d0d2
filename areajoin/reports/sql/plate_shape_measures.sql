WITH centred AS (
    SELECT id, dx, dy, min_x, min_y, x1 + x2 - 2 * min_x AS sum_x, y1 + y2 - 2 * min_y AS sum_y,
           (x1 - min_x) * dy - (y1 - min_y) * dx AS c
    FROM ring_sides JOIN ring_bounds USING (kind, id) WHERE kind = 'plate'
)
SELECT id AS plate_id, abs(sum(c)) / 2e24 AS area,
       CASE sign(sum(c)) WHEN 1 THEN 'counterclockwise' WHEN -1 THEN 'clockwise' ELSE 'flat' END AS winding,
       sum(sqrt(dx * dx + dy * dy)) / 1e12 AS perimeter,
       (min_x + fsum(sum_x * c::DOUBLE) / nullif(3 * sum(c), 0)) / 1e12 AS centroid_x,
       (min_y + fsum(sum_y * c::DOUBLE) / nullif(3 * sum(c), 0)) / 1e12 AS centroid_y
FROM centred GROUP BY id, min_x, min_y
