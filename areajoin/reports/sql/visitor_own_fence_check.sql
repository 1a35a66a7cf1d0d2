SELECT user_mac, longitude, latitude, case_id, create_time, CASE
    WHEN x IS NULL THEN 'no_position'
    WHEN fence_id IS NOT NULL THEN 'inside'
    WHEN case_id IN (SELECT case_id FROM working_fences) THEN 'outside'
    ELSE 'no_fence' END AS verdict, fence_id
FROM own_fence_sightings
