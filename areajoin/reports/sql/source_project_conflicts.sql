SELECT source_project_id, count(*) AS projects, min(id) AS chosen_id, arg_min(plate, id) AS chosen_plate_id,
       count(DISTINCT nullif(plate, 0)) AS distinct_plates,
       (SELECT count(*) FROM ledger_rows l WHERE incomplete AND l.source_project_id = p.source_project_id)
           AS exposed_rows
FROM projects p WHERE source_project_id IS NOT NULL GROUP BY source_project_id HAVING count(*) > 1
