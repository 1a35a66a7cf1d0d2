SELECT mac, lng AS work_longitude, lat AS work_latitude, device_type, coalesce(cycle_name, '') AS consume_cycle
FROM estimates LEFT JOIN nearest_cycle USING (x, y) WHERE place = 'work'
