SELECT id AS plate_a, other_id AS plate_b, bool_or(own_ends < 0 AND other_ends < 0) AS borders_cross
FROM side_meetings WHERE kind = 'plate' AND id < other_id GROUP BY ALL
