SELECT fence_id, case_id, fence_kind, a.single AS center_x, b.single AS center_y, radius
FROM site_fences LEFT JOIN numerals a ON center_lng = a.text LEFT JOIN numerals b ON center_lat = b.text
WHERE fence_id IN (SELECT id FROM ring_bounds WHERE kind = 'fence')
   OR fence_kind = 'circle' AND a.text IS NOT NULL AND b.text IS NOT NULL AND isfinite(radius) AND radius >= 0
