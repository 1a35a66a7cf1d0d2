WITH starts AS (
    SELECT v.kind, v.id, h.kind AS outer_kind, h.id AS outer_id
    FROM ring_vertices v JOIN ring_hits h USING (x, y) WHERE place = 1
), relations AS (
    SELECT id AS fence_id, other_id AS plate_id, 1 AS priority, 'borders_meet' AS relation
    FROM side_meetings WHERE kind = 'fence' AND other_kind = 'plate'
    UNION ALL SELECT id, outer_id, 2, 'fence_inside' FROM starts WHERE kind = 'fence' AND outer_kind = 'plate'
    UNION ALL SELECT outer_id, id, 3, 'plate_inside' FROM starts WHERE kind = 'plate' AND outer_kind = 'fence'
)
SELECT fence_id, plate_id, case_id, arg_min(relation, priority) AS relation
FROM relations JOIN site_fences USING (fence_id) GROUP BY ALL
