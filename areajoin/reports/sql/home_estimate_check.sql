SELECT mac, e.plate AS home_plate_id, s.plate AS night_plate_id,
       count(DISTINCT (create_time - INTERVAL 12 HOUR)::DATE) AS nights, e.plate = s.plate AS agrees
FROM current_estimates e JOIN sightings s ON user_mac = mac
WHERE place = 'home' AND s.plate <> 0 AND (hour(create_time) >= 22 OR hour(create_time) < 6)
GROUP BY mac, e.plate, s.plate HAVING nights >= 2
QUALIFY row_number() OVER (PARTITION BY mac ORDER BY nights DESC, s.plate) = 1
