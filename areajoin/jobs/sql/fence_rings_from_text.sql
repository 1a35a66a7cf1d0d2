SELECT fence_id,
       CASE WHEN ring IS NOT NULL THEN 'ok' WHEN rtrim(points, ';') <> '' THEN 'malformed' ELSE 'empty' END AS status,
       vertex_count, ring,
       (min_x * 0.000000000001)::DECIMAL(17, 12) AS min_x, (max_x * 0.000000000001)::DECIMAL(17, 12) AS max_x,
       (min_y * 0.000000000001)::DECIMAL(17, 12) AS min_y, (max_y * 0.000000000001)::DECIMAL(17, 12) AS max_y
FROM site_fences LEFT JOIN ring_bounds ON kind = 'fence' AND id = fence_id WHERE fence_kind = 'polygon'
