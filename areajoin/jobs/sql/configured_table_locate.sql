WITH distances AS (
    SELECT x, y, id, radius,
           sqrt((fx - center_lng) * (fx - center_lng) + (fy - center_lat) * (fy - center_lat))::FLOAT AS distance
    FROM (SELECT DISTINCT x, y, fx, fy FROM estimates WHERE place = 'work' AND x IS NOT NULL)
    JOIN ring_bounds ON kind = 'plate'
), nearest AS (
    SELECT x, y, arg_min(id, (if(distance <= radius, 0, distance), id)) AS id FROM distances GROUP BY x, y
)
SELECT mac, work_longitude, work_latitude, device_type,
       coalesce(plate::VARCHAR, '') AS containing_plate, coalesce(id::VARCHAR, '') AS nearest_plate,
       coalesce(TRY_CAST(regexp_extract(in_cycle, '^[+-]?[0-9]+$') AS INT), 0) AS containing_cycle_code,
       coalesce(TRY_CAST(regexp_extract(cycle_name, '^[+-]?[0-9]+$') AS INT), 0) AS nearest_cycle_code
FROM device_work LEFT JOIN located_texts ON work_longitude = lng AND work_latitude = lat
LEFT JOIN nearest USING (x, y) LEFT JOIN nearest_cycle USING (x, y)
