SELECT mac, h.x AS home_x, h.y AS home_y, w.x AS work_x, w.y AS work_y, h.plate AS home_plate_id,
       w.plate AS work_plate_id,
       sqrt(pow(h.x - w.x, 2) + pow(h.y - w.y, 2)) / 1e12 AS distance
FROM current_estimates h JOIN current_estimates w USING (mac)
WHERE h.place = 'home' AND w.place = 'work' AND h.plate <> 0 AND w.plate <> 0
