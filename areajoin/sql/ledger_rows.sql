SELECT table_name, id, source_project_id, plate_id, plate_name, district_id, district_name,
       plate_id IS NULL OR plate_name IS NULL OR district_id IS NULL OR district_name IS NULL AS incomplete
FROM (
    SELECT 'deal_info' AS table_name, * FROM deal_info
    UNION ALL BY NAME SELECT 'marketable_info' AS table_name, * FROM marketable_info
    UNION ALL BY NAME SELECT 'supply_info' AS table_name, * FROM supply_info
)
