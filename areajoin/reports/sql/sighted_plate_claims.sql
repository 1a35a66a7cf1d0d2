-- Each sighted position with every plate that contains it.
SELECT (x * 0.000000000001)::DECIMAL(17, 12) AS x, (y * 0.000000000001)::DECIMAL(17, 12) AS y, id AS plate_id, on_edge,
       at_vertex, count(*) AS sightings
FROM sightings JOIN ring_hits USING (x, y) WHERE kind = 'plate' GROUP BY ALL
