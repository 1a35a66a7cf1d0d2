-- The vertex rows of plates, cycles and polygon fences, with their coordinates as text.
SELECT 'plate' AS kind, plate_id::VARCHAR AS key, plate_id AS id, lng::VARCHAR AS lng, lat::VARCHAR AS lat, sort_id
FROM plate_coordinates
UNION ALL
SELECT 'cycle', cycle_name, NULL, lng, lat, sort_id FROM cycle_coordinates
UNION ALL
SELECT 'fence', fence_id::VARCHAR, fence_id, split_part(piece, ',', 1), split_part(piece, ',', 2), place
FROM (
    SELECT fence_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT fence_id, string_split(rtrim(points, ';'), ';') AS pieces FROM site_fences
        WHERE fence_kind = 'polygon')
)
