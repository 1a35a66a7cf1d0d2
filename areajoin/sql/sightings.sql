SELECT v.*, x, y, fx, fy, coalesce(plate, 0) AS plate, in_cycle
FROM visitor_map v LEFT JOIN located_texts ON longitude = lng AND latitude = lat
