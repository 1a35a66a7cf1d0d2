-- Which working fences cover which sighted positions.
SELECT fence_id, case_id AS fence_case_id, x, y FROM working_fences JOIN ring_hits ON kind = 'fence' AND id = fence_id
UNION ALL
SELECT fence_id, case_id, x, y
FROM working_fences JOIN (SELECT DISTINCT x, y, fx, fy FROM position_texts)
  ON sqrt((fx - center_x) * (fx - center_x) + (fy - center_y) * (fy - center_y))::FLOAT <= radius
WHERE fence_kind = 'circle'
