SELECT user_mac, longitude, latitude, case_id, create_time, coalesce(lowest, 0) AS plate_id
FROM sightings LEFT JOIN (SELECT x, y, min(id) AS lowest FROM plate_circle_hits WHERE contained GROUP BY ALL)
    USING (x, y)
