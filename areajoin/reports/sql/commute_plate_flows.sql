SELECT home_plate_id, work_plate_id, count(*) AS commuters,
       count(*) / sum(count(*)) OVER (PARTITION BY home_plate_id) AS home_share, avg(distance) AS mean_distance
FROM commuters GROUP BY home_plate_id, work_plate_id
