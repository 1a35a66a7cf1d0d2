SELECT table_name, l.id, p.id AS project_id, l.plate_id AS stored_plate_id, plate AS located_plate_id
FROM ledger_rows l JOIN source_projects p USING (source_project_id)
WHERE NOT incomplete AND plate <> 0 AND plate <> l.plate_id
