WITH distances AS (
    SELECT x, y, id, radius,
           sqrt((fx - center_lng) * (fx - center_lng) + (fy - center_lat) * (fy - center_lat))::FLOAT AS distance
    FROM (SELECT DISTINCT x, y, fx, fy FROM estimates WHERE place = 'work' AND plate = 0 AND x IS NOT NULL)
    JOIN ring_bounds ON kind = 'plate'
), nearest AS (
    SELECT x, y, arg_min(id, (if(distance <= radius, 0, distance), id)) AS id FROM distances GROUP BY x, y
)
SELECT mac, lng AS work_longitude, lat AS work_latitude, coalesce(id, plate) AS plate_id,
       CASE WHEN plate <> 0 THEN 'contained' WHEN id IS NOT NULL THEN 'nearest' ELSE 'none' END AS matched_by
FROM estimates LEFT JOIN nearest USING (x, y) WHERE place = 'work'
