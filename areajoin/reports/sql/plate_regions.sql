WITH RECURSIVE reached(plate_id, origin) AS (
    SELECT id, id FROM ring_bounds WHERE kind = 'plate'
    UNION SELECT dst, origin FROM reached JOIN plate_links ON src = plate_id WHERE origin < dst
)
SELECT plate_id, min(origin) AS region_id, count(*) OVER (PARTITION BY min(origin)) AS region_size,
       (SELECT count(*) FROM plate_links WHERE src = plate_id) AS neighbours
FROM reached GROUP BY plate_id
