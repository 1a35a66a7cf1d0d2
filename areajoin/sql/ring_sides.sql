-- The edges of every ring, with their bounding boxes.
SELECT *, least(x1, x2) AS west, greatest(x1, x2) AS east, least(y1, y2) AS south, greatest(y1, y2) AS north,
       (x2 - x1)::HUGEINT AS dx, (y2 - y1)::HUGEINT AS dy
FROM (
    SELECT kind, key, id, place::INT AS edge_no, x AS x1, y AS y1,
           coalesce(lead(x) OVER ring, first_value(x) OVER ring) AS x2,
           coalesce(lead(y) OVER ring, first_value(y) OVER ring) AS y2
    FROM ring_vertices WINDOW ring AS (PARTITION BY kind, key ORDER BY place)
)
