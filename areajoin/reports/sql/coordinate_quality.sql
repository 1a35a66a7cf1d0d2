WITH positioned AS (
    SELECT 'project_info' AS table_name, lng, lat, x, y, plate FROM projects
    UNION ALL SELECT 'visitor_map', longitude, latitude, x, y, plate FROM sightings
    UNION ALL SELECT 'device_' || place, lng, lat, x, y, plate FROM estimates
)
SELECT table_name, CASE
    WHEN regexp_full_match(coalesce(lng, ''), '[\x00-\x20]*') OR regexp_full_match(coalesce(lat, ''), '[\x00-\x20]*')
        THEN 'missing'
    WHEN x IS NULL THEN 'unusable'
    WHEN x = 0 AND y = 0 THEN 'zero'
    WHEN plate <> 0 THEN 'located'
    WHEN swapped_plate <> 0 THEN 'swapped'
    WHEN abs(x) > 180000000000000 OR abs(y) > 90000000000000 THEN 'out_of_range'
    ELSE 'uncovered' END AS verdict, count(*) AS row_count
FROM positioned
LEFT JOIN (SELECT h.y AS x, h.x AS y, min(id) AS swapped_plate FROM ring_hits h WHERE kind = 'plate' GROUP BY ALL)
USING (x, y)
GROUP BY ALL
