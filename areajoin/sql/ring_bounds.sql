-- Every ring as text, with its exact box, its box in floats and its bounding circle.
SELECT *, ((min_lng + max_lng) / 2)::FLOAT AS center_lng, ((min_lat + max_lat) / 2)::FLOAT AS center_lat,
       (sqrt((max_lng - min_lng) * (max_lng - min_lng) + (max_lat - min_lat) * (max_lat - min_lat)) / 2)::FLOAT
           AS radius
FROM (
    SELECT kind, key, id, count(*)::INT AS vertex_count,
           string_agg((x * 0.000000000001) || ',' || (y * 0.000000000001), ';' ORDER BY place) AS ring,
           min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
           min(fx) AS min_lng, max(fx) AS max_lng, min(fy) AS min_lat, max(fy) AS max_lat
    FROM ring_vertices GROUP BY kind, key, id
)
