SELECT plate_a AS src, plate_b AS dst FROM plate_adjacency UNION ALL SELECT plate_b, plate_a FROM plate_adjacency
