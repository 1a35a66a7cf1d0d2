SELECT (s.x * 0.000000000001)::DECIMAL(17, 12) AS x, (s.y * 0.000000000001)::DECIMAL(17, 12) AS y, plate AS plate_id,
       count(*) AS sightings, count(DISTINCT user_mac) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY plate) AS plate_share
FROM sightings s WHERE s.x IS NOT NULL GROUP BY s.x, s.y, plate QUALIFY devices >= 5
