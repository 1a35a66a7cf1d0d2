WITH fixes AS (
    SELECT user_mac, create_time, x::HUGEINT AS x, y::HUGEINT AS y, plate, count(*) AS copies,
           epoch_us(create_time)::HUGEINT * 1000 AS travel
    FROM sightings s WHERE user_mac IS NOT NULL AND create_time IS NOT NULL AND s.x IS NOT NULL GROUP BY ALL
), triples AS (
    SELECT lag(fixes) OVER trail AS a, fixes AS b, lead(fixes) OVER trail AS c
    FROM fixes WINDOW trail AS (PARTITION BY user_mac ORDER BY create_time, x, y)
)
SELECT b.user_mac AS user_mac, b.create_time AS create_time,
       (b.x::BIGINT * 0.000000000001)::DECIMAL(17, 12) AS x, (b.y::BIGINT * 0.000000000001)::DECIMAL(17, 12) AS y,
       b.copies AS sightings, b.plate AS plate_id, a.plate AS previous_plate_id
FROM triples
WHERE list_transform([[a, b], [b, c], [a, c]], lambda p:
    (p[2].x - p[1].x) * (p[2].x - p[1].x) + (p[2].y - p[1].y) * (p[2].y - p[1].y)
    > (10000000000 + p[2].travel - p[1].travel) * (10000000000 + p[2].travel - p[1].travel)) = [true, true, false]
