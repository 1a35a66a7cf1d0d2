SELECT x, y, plate_id, (count(*) OVER place)::INT AS plate_count, sightings,
       plate_id = min(plate_id) OVER place AS chosen
FROM sighted_plate_claims WINDOW place AS (PARTITION BY x, y) QUALIFY plate_count > 1
