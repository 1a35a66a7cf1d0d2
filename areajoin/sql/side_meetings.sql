-- Edges that share a point: within one ring, between two plates, and between a fence and a plate.
WITH wanted AS (
    SELECT a, b FROM ring_sides a JOIN ring_sides b
      ON a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
    WHERE a.kind <> 'cycle' AND b.kind = 'plate'
    UNION ALL
    SELECT a, b FROM ring_sides a JOIN ring_sides b ON a.kind = b.kind AND a.key = b.key
     AND a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
    WHERE a.kind <> 'plate'
)
SELECT a.kind, a.key, a.id, a.edge_no, b.kind AS other_kind, b.key AS other_key, b.id AS other_id,
       b.edge_no AS other_edge_no,
       sign(a.dx * (b.y1 - a.y1) - a.dy * (b.x1 - a.x1)) * sign(a.dx * (b.y2 - a.y1) - a.dy * (b.x2 - a.x1))
           AS other_ends,
       sign(b.dx * (a.y1 - b.y1) - b.dy * (a.x1 - b.x1)) * sign(b.dx * (a.y2 - b.y1) - b.dy * (a.x2 - b.x1)) AS own_ends
FROM wanted WHERE other_ends <= 0 AND own_ends <= 0
