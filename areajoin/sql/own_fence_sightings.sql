-- Every sighting with the lowest fence of its own site that covers it.
SELECT s.*, fence_id
FROM sightings s
LEFT JOIN (SELECT x, y, fence_case_id AS case_id, min(fence_id) AS fence_id FROM fence_cover GROUP BY ALL)
USING (x, y, case_id)
