-- Which rings contain which positions. Also covers positions with their axes exchanged, and first vertices.
WITH probes AS (
    SELECT x, y FROM position_texts UNION SELECT y, x FROM position_texts
    UNION SELECT x, y FROM ring_vertices WHERE place = 1
), boxed AS MATERIALIZED (
    SELECT kind, key, x, y FROM probes JOIN ring_bounds ON x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y
), level_edges AS (
    SELECT *, dx * (y - y1) - dy * (x - x1) AS turn
    FROM boxed JOIN ring_sides USING (kind, key) WHERE y BETWEEN south AND north
)
SELECT kind, key, id, x, y,
       min(edge_no) FILTER (x BETWEEN west AND east AND abs(turn) <= 1000000000000000) AS on_edge,
       bool_or(x = x1 AND y = y1) AS at_vertex
FROM level_edges GROUP BY kind, key, id, x, y
HAVING on_edge IS NOT NULL OR count(*) FILTER (y < north AND sign(turn) = sign(dy)) % 2 = 1
