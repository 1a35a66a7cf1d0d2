SELECT table_name, count(*) AS row_count, count(area) AS placed_rows, count(DISTINCT area) AS areas
FROM (
    SELECT table_name, nullif(plate_id, 0)::VARCHAR AS area FROM project_backfill_cascade
    UNION ALL SELECT 'plate_visitor_map', nullif(plate_id, 0)::VARCHAR FROM visitor_plate
    UNION ALL SELECT 'device_geo_info', nullif(plate_id, 0)::VARCHAR FROM device_plate_district
    UNION ALL SELECT 'home_consume_cycle', nullif(consume_cycle, '') FROM home_consume_cycle
    UNION ALL SELECT 'work_consume_cycle', nullif(consume_cycle, '') FROM work_consume_cycle
) GROUP BY table_name
