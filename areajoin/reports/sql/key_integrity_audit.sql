WITH links AS (
    SELECT 'plate_coordinates>plates' AS link, plate_id AS key, plate_id IN (SELECT plate_id FROM plates) AS known
    FROM plate_coordinates
    UNION ALL SELECT 'plates>plate_coordinates', plate_id, plate_id IN (SELECT plate_id FROM plate_coordinates)
    FROM plates
    UNION ALL SELECT 'project_info>plates', plate_id, plate_id IN (SELECT plate_id FROM plates) FROM project_info
    UNION ALL SELECT 'plates>districts', district_id, district_id IN (SELECT district_id FROM districts) FROM plates
    UNION ALL SELECT 'project_info>districts', district_id, district_id IN (SELECT district_id FROM districts)
    FROM project_info
    UNION ALL SELECT table_name || '>project_info', source_project_id,
                     source_project_id IN (SELECT source_project_id FROM project_info)
    FROM ledger_rows
)
SELECT link, count(*) AS child_rows, count(*) - count(key) AS null_rows,
       count(key) FILTER (known IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (known IS NOT TRUE) AS orphan_keys
FROM links GROUP BY link
