SELECT id, source_project_id, project_name, lng, lat,
       if(n.plate_id IS NULL, p.plate_id, n.plate_id) AS plate_id,
       if(n.plate_id IS NULL, p.plate_name, n.plate_name) AS plate_name,
       if(n.plate_id IS NULL, p.district_id, n.district_id) AS district_id,
       if(n.plate_id IS NULL, p.district_name, n.district_name) AS district_name
FROM projects p LEFT JOIN (SELECT * FROM plates JOIN districts USING (district_id)) n
  ON p.plate = n.plate_id AND (p.plate_id IS NULL OR p.plate_name IS NULL)
