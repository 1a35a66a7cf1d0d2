WITH placed AS (
    SELECT date_trunc('week', create_time)::DATE AS week_start, d.city, district_id, plate AS plate_id, user_mac
    FROM sightings LEFT JOIN plates p ON plate = p.plate_id LEFT JOIN districts d USING (district_id)
    WHERE plate <> 0 AND create_time IS NOT NULL
)
SELECT week_start,
       CASE grouping(city, district_id, plate_id) WHEN 0 THEN 'plate' WHEN 1 THEN 'district'
           WHEN 3 THEN 'city' ELSE 'all'
       END AS area_level,
       city, district_id, plate_id, count(*) AS sightings, count(DISTINCT user_mac) AS devices
FROM placed GROUP BY week_start, ROLLUP (city, district_id, plate_id)
