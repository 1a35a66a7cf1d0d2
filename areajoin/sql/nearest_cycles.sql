-- The three nearest cycles of every position of an estimate or project.
SELECT x, y, key AS cycle_name, center_distance, center_distance <= radius AS in_circle,
       row_number() OVER (PARTITION BY x, y ORDER BY if(center_distance <= radius, 0, center_distance), key)
           AS cycle_rank
FROM (
    SELECT x, y, key, radius,
           sqrt((fx - center_lng) * (fx - center_lng) + (fy - center_lat) * (fy - center_lat))::FLOAT AS center_distance
    FROM (SELECT x, y, fx, fy FROM estimates UNION SELECT x, y, fx, fy FROM projects)
    JOIN ring_bounds ON kind = 'cycle' AND x IS NOT NULL
)
QUALIFY cycle_rank <= 3
