SELECT mac, lng AS home_longitude, lat AS home_latitude, device_type, coalesce(cycle_name, '') AS consume_cycle
FROM estimates LEFT JOIN nearest_cycle USING (x, y) WHERE place = 'home'
