SELECT x, y, plate_id, on_edge AS edge_no, at_vertex, sightings FROM sighted_plate_claims WHERE on_edge IS NOT NULL
