WITH compared AS (
    SELECT table_name, id, unnest(['plate_id', 'plate_name', 'district_id', 'district_name']) AS column_name,
           unnest([o.plate_id::VARCHAR, o.plate_name, o.district_id::VARCHAR, o.district_name]) AS old_value,
           unnest([n.plate_id::VARCHAR, n.plate_name, n.district_id::VARCHAR, n.district_name]) AS new_value
    FROM (SELECT * FROM ledger_rows UNION ALL BY NAME SELECT 'project_info' AS table_name, * FROM project_info) o
    JOIN project_backfill_cascade n USING (table_name, id)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
