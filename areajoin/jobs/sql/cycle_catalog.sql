SELECT key AS cycle_name, vertex_count, ring, min_lng::DOUBLE AS min_lng, max_lng::DOUBLE AS max_lng,
       min_lat::DOUBLE AS min_lat, max_lat::DOUBLE AS max_lat, center_lng::DOUBLE AS center_lng,
       center_lat::DOUBLE AS center_lat, radius::DOUBLE AS radius
FROM ring_bounds WHERE kind = 'cycle'
