SELECT user_mac, longitude, latitude, case_id, create_time, coalesce(in_cycle, '') AS consume_cycle FROM sightings
