SELECT mac, lng AS work_longitude, lat AS work_latitude, device_type, plate AS plate_id, district_id
FROM estimates LEFT JOIN plates ON plate = plates.plate_id WHERE place = 'work'
