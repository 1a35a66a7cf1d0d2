WITH RECURSIVE outlined AS (
    SELECT id AS plate_id FROM ring_bounds WHERE kind = 'plate'
), anchored AS (
    SELECT plate_id, district_id FROM outlined JOIN plates USING (plate_id) JOIN districts USING (district_id)
), reached(plate_id, district_id, hops) AS (
    SELECT plate_id, district_id, 0 FROM anchored
    UNION SELECT dst, district_id, hops + 1 FROM reached JOIN plate_links ON src = plate_id
    WHERE dst NOT IN (SELECT plate_id FROM anchored)
      AND hops < (SELECT count(*) FROM outlined) - (SELECT count(*) FROM anchored)
)
SELECT plate_id, district_id, hops FROM outlined LEFT JOIN reached USING (plate_id)
QUALIFY row_number() OVER (PARTITION BY plate_id ORDER BY hops, district_id) = 1
