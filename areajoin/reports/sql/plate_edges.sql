SELECT id AS plate_id, edge_no,
       (x1 * 0.000000000001)::DECIMAL(17, 12) AS x1, (y1 * 0.000000000001)::DECIMAL(17, 12) AS y1,
       (x2 * 0.000000000001)::DECIMAL(17, 12) AS x2, (y2 * 0.000000000001)::DECIMAL(17, 12) AS y2,
       sqrt(dx * dx + dy * dy) / 1e12 AS edge_length,
       (dx * coalesce(lead(dy) OVER ring, first_value(dy) OVER ring)
        - dy * coalesce(lead(dx) OVER ring, first_value(dx) OVER ring))::DECIMAL(38, 0)
       * 0.000000000000000000000001 AS turn
FROM ring_sides WHERE kind = 'plate' WINDOW ring AS (PARTITION BY id ORDER BY edge_no)
