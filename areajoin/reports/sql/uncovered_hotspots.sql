WITH RECURSIVE uncovered AS (
    SELECT user_mac, (x * 0.000000000001)::DECIMAL(17, 12) AS lng, (y * 0.000000000001)::DECIMAL(17, 12) AS lat,
           floor(x * 0.0000000001)::BIGINT AS cx, floor(y * 0.0000000001)::BIGINT AS cy
    FROM sightings WHERE plate = 0 AND (x <> 0 OR y <> 0) AND abs(x) <= 180000000000000 AND abs(y) <= 90000000000000
), dense AS (
    SELECT cx, cy FROM uncovered GROUP BY ALL HAVING count(*) >= 3
), reached(cx, cy, origin) AS (
    SELECT cx, cy, [cx, cy] FROM dense
    UNION SELECT d.cx, d.cy, origin
    FROM reached r JOIN dense d ON d.cx BETWEEN r.cx - 1 AND r.cx + 1 AND d.cy BETWEEN r.cy - 1 AND r.cy + 1
)
SELECT name[1] AS cell_x, name[2] AS cell_y, count(DISTINCT (cx, cy)) AS cells, count(*) AS sightings,
       count(DISTINCT user_mac) AS devices, min(lng) AS min_x, max(lng) AS max_x, min(lat) AS min_y, max(lat) AS max_y
FROM uncovered JOIN (SELECT cx, cy, min(origin) AS name FROM reached GROUP BY ALL) USING (cx, cy) GROUP BY name
