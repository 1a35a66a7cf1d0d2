SELECT 'project_info' AS table_name, id, source_project_id, plate_id, plate_name, district_id, district_name
FROM project_backfill
UNION ALL
SELECT table_name, l.id, l.source_project_id,
       if(p.id IS NULL, l.plate_id, p.plate_id), if(p.id IS NULL, l.plate_name, p.plate_name),
       if(p.id IS NULL, l.district_id, p.district_id), if(p.id IS NULL, l.district_name, p.district_name)
FROM ledger_rows l LEFT JOIN (SELECT * FROM project_backfill WHERE id IN (SELECT id FROM source_projects)) p
  ON l.source_project_id = p.source_project_id AND incomplete
