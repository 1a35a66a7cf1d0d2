SELECT visit_type, user_mac, longitude, latitude, case_id, city, create_time, plate AS plate_id FROM sightings
