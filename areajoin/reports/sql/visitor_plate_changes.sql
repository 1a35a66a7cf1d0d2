SELECT coalesce(plate_id, 0) AS old_plate_id, plate AS new_plate_id, CASE
    WHEN coalesce(plate_id, 0) = 0 THEN if(plate = 0, 'unplaced', 'filled')
    WHEN plate = 0 THEN 'cleared'
    WHEN plate = plate_id THEN 'kept'
    ELSE 'moved' END AS change_kind, count(*) AS sightings, count(DISTINCT case_id) AS sites
FROM sightings GROUP BY ALL
