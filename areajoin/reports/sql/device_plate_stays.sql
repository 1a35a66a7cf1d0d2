WITH steps AS (
    SELECT user_mac, create_time, plate, row_number() OVER trail AS step,
           plate = lag(plate) OVER trail
               AND create_time <= lag(create_time) OVER trail + INTERVAL 30 MINUTE AS continues
    FROM sightings WHERE user_mac IS NOT NULL AND create_time IS NOT NULL AND x IS NOT NULL
    WINDOW trail AS (PARTITION BY user_mac ORDER BY create_time, plate)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY user_mac ORDER BY step) AS stay_no FROM steps
)
SELECT user_mac, stay_no, plate AS plate_id, min(create_time) AS first_time, max(create_time) AS last_time,
       count(*) AS sightings
FROM numbered GROUP BY ALL
