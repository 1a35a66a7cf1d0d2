SELECT s.city AS reported_city, d.city AS located_city, count(*) AS sightings,
       count(*) / sum(count(*)) OVER (PARTITION BY s.city) AS reported_share
FROM sightings s LEFT JOIN plates p ON p.plate_id = plate LEFT JOIN districts d USING (district_id)
WHERE plate <> 0 GROUP BY s.city, d.city
