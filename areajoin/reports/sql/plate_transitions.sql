WITH steps AS (
    SELECT user_mac, lag(plate) OVER trail AS from_plate_id, plate AS to_plate_id,
           epoch(create_time - lag(create_time) OVER trail) AS seconds
    FROM sightings WHERE user_mac IS NOT NULL AND create_time IS NOT NULL AND plate <> 0
    WINDOW trail AS (PARTITION BY user_mac ORDER BY create_time, plate)
)
SELECT from_plate_id, to_plate_id, count(*) AS moves, count(DISTINCT user_mac) AS devices, avg(seconds) AS mean_seconds
FROM steps WHERE from_plate_id <> to_plate_id AND seconds <= 7200 GROUP BY ALL
