-- Home and workplace estimates with their position and plate.
SELECT e.*, x, y, fx, fy, coalesce(plate, 0) AS plate
FROM (
    SELECT 'home' AS place, mac, home_longitude AS lng, home_latitude AS lat, device_type, update_date FROM device_home
    UNION ALL SELECT 'work', mac, work_longitude, work_latitude, device_type, update_date FROM device_work
) e LEFT JOIN located_texts USING (lng, lat)
