SELECT * FROM projects WHERE source_project_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_project_id ORDER BY id) = 1
