WITH attended AS (
    SELECT case_id, user_mac, count(*) OVER (PARTITION BY case_id) AS devices
    FROM own_fence_sightings WHERE fence_id IS NOT NULL AND user_mac IS NOT NULL GROUP BY case_id, user_mac
)
SELECT a.case_id AS case_a, b.case_id AS case_b, count(*) AS shared_devices,
       count(*) / (a.devices + b.devices - count(*)) AS overlap_share
FROM attended a JOIN attended b ON a.user_mac = b.user_mac AND a.case_id < b.case_id
GROUP BY a.case_id, b.case_id, a.devices, b.devices HAVING count(*) >= 2
