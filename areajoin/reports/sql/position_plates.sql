SELECT (x * 0.000000000001)::DECIMAL(17, 12) AS x, (y * 0.000000000001)::DECIMAL(17, 12) AS y, count(*) AS sightings,
       plate AS plate_id
FROM sightings s WHERE s.x IS NOT NULL GROUP BY ALL
