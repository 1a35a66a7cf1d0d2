SELECT id, r.plate_id AS stored_plate_id, plate AS located_plate_id,
       CASE WHEN r.plate_id <> plate THEN 'plate'
            WHEN r.district_id IS DISTINCT FROM p.district_id THEN 'district'
            WHEN r.plate_name IS DISTINCT FROM p.plate_name OR r.district_name IS DISTINCT
            FROM d.district_name THEN 'name'
       END AS drift
FROM projects r JOIN plates p ON p.plate_id = plate JOIN districts d ON d.district_id = p.district_id
WHERE r.plate_id IS NOT NULL AND r.plate_name IS NOT NULL AND drift IS NOT NULL
