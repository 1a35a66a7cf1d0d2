SELECT user_mac, longitude, latitude, case_id, create_time, load_date, outcome,
       if(outcome = 'accepted', plate, NULL) AS plate_id
FROM (
    SELECT *, CASE
        WHEN user_mac IS NULL THEN 'no_device'
        WHEN create_time IS NULL THEN 'no_time'
        WHEN x IS NULL THEN 'no_position'
        WHEN x = 0 AND y = 0 OR abs(x) > 180000000000000 OR abs(y) > 90000000000000 THEN 'bad_position'
        WHEN row_number() OVER (
            PARTITION BY visit_type, user_mac, longitude, latitude, case_id, city, create_time, plate_id
            ORDER BY load_date) = 1 THEN 'accepted'
        ELSE 'resent' END AS outcome
    FROM sightings
)
