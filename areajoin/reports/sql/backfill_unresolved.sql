WITH reasons AS (
    SELECT 'project_info' AS table_name, id, CASE
        WHEN p.plate_id IS NOT NULL AND p.plate_name IS NOT NULL THEN 'not_due'
        WHEN x IS NULL THEN 'no_position'
        WHEN plate = 0 THEN 'no_plate'
        WHEN l.plate_id IS NULL THEN 'unknown_plate'
        WHEN d.district_id IS NULL THEN 'unknown_district'
        ELSE 'null_name' END AS reason
    FROM projects p LEFT JOIN plates l ON plate = l.plate_id LEFT JOIN districts d ON l.district_id = d.district_id
    UNION ALL
    SELECT table_name, id, CASE
        WHEN source_project_id IS NULL THEN 'null_source'
        WHEN source_project_id IN (SELECT source_project_id FROM project_info) THEN 'incomplete_project'
        ELSE 'unknown_source' END
    FROM ledger_rows
)
SELECT table_name, id, reason,
       (plate_id IS NULL)::INT + (plate_name IS NULL)::INT + (district_id IS NULL)::INT + (district_name IS NULL)::INT
       AS null_columns
FROM project_backfill_cascade JOIN reasons USING (table_name, id) WHERE null_columns > 0
