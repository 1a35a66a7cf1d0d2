SELECT mac, arg_min(id, (square, id)) AS project_id, sqrt(min(square)) / 1e12 AS distance
FROM (
    SELECT mac, id, (e.x - p.x)::HUGEINT * (e.x - p.x) + (e.y - p.y)::HUGEINT * (e.y - p.y) AS square
    FROM current_estimates e LEFT JOIN (SELECT * FROM projects WHERE x <> 0 OR y <> 0) p ON true WHERE place = 'home'
) GROUP BY mac
