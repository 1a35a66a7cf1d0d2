SELECT fence_id, fence_kind, count(s.x) AS sightings, count(DISTINCT user_mac) AS devices,
       count(*) FILTER (s.case_id = f.case_id) AS own_sightings
FROM working_fences f LEFT JOIN fence_cover USING (fence_id) LEFT JOIN sightings s USING (x, y) GROUP BY ALL
