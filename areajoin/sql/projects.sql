SELECT p.*, x, y, fx, fy, coalesce(plate, 0) AS plate FROM project_info p LEFT JOIN located_texts USING (lng, lat)
