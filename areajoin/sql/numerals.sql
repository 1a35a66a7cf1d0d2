-- Every usable coordinate text, with its value in units of 1e-12 degree and as a 32-bit float.
WITH texts AS (
    SELECT unnest([lng, lat]) AS text FROM raw_vertices
    UNION SELECT unnest([longitude, latitude]) FROM visitor_map
    UNION SELECT unnest([home_longitude, home_latitude]) FROM device_home
    UNION SELECT unnest([work_longitude, work_latitude]) FROM device_work
    UNION SELECT unnest([center_lng, center_lat]) FROM site_fences
    UNION SELECT unnest([lng, lat]) FROM project_info
), parsed AS (
    SELECT text, TRY_CAST(
        regexp_extract(text, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1)
        AS DECIMAL(17, 12)) AS degrees
    FROM texts
)
SELECT text, (degrees::DECIMAL(38, 12) * 1000000000000)::BIGINT AS units, degrees::VARCHAR::FLOAT AS single
FROM parsed WHERE degrees IS NOT NULL
